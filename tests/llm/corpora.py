"""Small test corpora. All text, names and numbers are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import cache
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from loadbay.llm.tokens.vocabulary import DEFAULT_TOKENIZER
from tests.builders import create_df

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu än él".split()
# Column names that could collide with the operators' temporary columns.
CONFLICTING_COLUMNS = """key _key KEY_ _on_key _salt fingerprint fingerprints leader of found row rule origin
    draw size share weight family count n_words content page payload shard variant""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic random text, so that different seeds share no passage."""
    rng = Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words)


# Nulls, blanks, a very long text, a duplicate row, a duplicate ID and the bigint min and max.
EDGE_CASE_ROWS = [
    (None, generate_text(-1, 30)),
    (None, None),
    (-7, None),
    (-6, ""),
    (-5, " \t\r\n "),
    (-4, generate_text(-2, 250_000)),
    (-3, generate_text(-3, 40)),
    (-3, generate_text(-3, 40)),
    (-2, generate_text(-4, 40)),
    (-2, generate_text(-5, 40)),
    (-(2**63), "ÀB c\x00d e 😀 中文"),
    (2**63 - 1, "x" * 5_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text) rows with conflicting extra columns."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS}).coalesce(3)


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that the schema and the values of the extra columns are unchanged."""
    assert result_df.dtypes == input_df.dtypes
    assert {
        tuple(row)
        for row in result_df.select(*CONFLICTING_COLUMNS).distinct().collect()
    } <= {tuple(CONFLICTING_COLUMNS)}


@cache
def tokenizer_definition() -> str:
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    with open(path, encoding="utf-8") as file:
        return file.read()


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_str(tokenizer_definition())


def reference_token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids

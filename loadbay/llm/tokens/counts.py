"""Compute exact token counts with a compiled transducer, without materializing the tokens."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from loadbay.llm.arrays import bounds_of
from loadbay.llm.tokens.scan import TransitionTable, scan_chunks
from loadbay.llm.tokens.transducer import END, TokenTransducer
from loadbay.llm.tokens.vocabulary import broadcast_tokenizer
from loadbay.llm.workers import apply_text_udf, sanitize_text

CHUNK_BYTES = 64
# A scan can add one state per byte, so this bounds how far the table can exceed its size limit.
CHUNKS_PER_SCAN = 4096


def token_count(
    spark: SparkSession, tokenizer: str | None = None, column: str = "text"
) -> Column:
    """Return a column of token counts for a text column, matching the ``tokenizers`` library.

    No BOS or EOS token is added, and a special token's text counts as that token. Null and empty
    texts have 0 tokens. Texts are never truncated, and no shuffle is required.
    """
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer)
    return apply_text_udf(
        spark,
        lambda texts: count_tokens_per_text(compiled(tokenizer_broadcast.value), texts),
        "bigint",
        column,
    )


def count_tokens(docs_df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` (see ``token_count``) to every row.

    Existing columns with those names are replaced.
    """
    return docs_df.withColumns(
        {
            "n_bytes": octet_length(sanitize_text("text")).cast("long"),
            "n_tokens": token_count(docs_df.sparkSession, tokenizer),
        }
    )


@lru_cache(maxsize=1)
def compiled(definition: str) -> TransitionTable:
    """Return a tokenizer's transition table, cached across tasks in each worker process."""
    transducer = TokenTransducer(definition)
    return TransitionTable(transducer.start, transducer.step)


def count_tokens_per_text(
    table: TransitionTable, texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> pa.Array:
    """Count the tokens in each text, padding with end markers so that texts never share a chunk."""
    utf8_texts = texts.cast(pa.large_binary()).to_pylist()
    chunk_counts = [len(text) // chunk_bytes + 1 for text in utf8_texts]
    padded = (
        text.ljust(n_chunks * chunk_bytes, bytes([END]))
        for text, n_chunks in zip(utf8_texts, chunk_counts)
    )
    chunks = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, chunk_bytes)
    running_totals = [np.zeros(1, np.int64)]
    state = table.START
    for start in range(0, len(chunks), CHUNKS_PER_SCAN):
        batch = chunks[start : start + CHUNKS_PER_SCAN]
        emitted_counts, state = scan_chunks(table, batch, table.make_room(state))
        running_totals.append(running_totals[-1][-1] + emitted_counts)
    return pa.array(np.diff(np.concatenate(running_totals)[bounds_of(chunk_counts)]))

"""Tests for the compiled token transducer and its prefix scan, checked against the `tokenizers` library."""

import json
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from loadbay.llm.tokens.counts import compiled, count_tokens_per_text, count_tokens
from loadbay.llm.tokens.merges import MergeTransducer, MergeState
from loadbay.llm.tokens.scan import TransitionTable, scan_chunks
from loadbay.llm.tokens.transducer import TokenTransducer
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    tokenizer_definition,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'srelvdmtA1é!.= 　\x1c\x85中😀",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|end",
    "<",
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map(
    "".join
) | st.text(max_size=25)


def assert_counts(texts, chunk_bytes=64, table=None):
    counts = count_tokens_per_text(
        table or compiled(tokenizer_definition()), pa.array(texts), chunk_bytes
    )
    assert counts.to_pylist() == [len(reference_token_ids(text)) for text in texts]


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=8), st.sampled_from([1, 3, 64]))
def test_counts_match_reference_for_any_chunk_size(texts, chunk_bytes):
    assert_counts(texts, chunk_bytes)


def test_counts_match_reference_for_alignment_sensitive_repeats():
    assert_counts(
        [
            unit * n_repeats
            for unit in [*"a=- ", "ab", "00"]
            for n_repeats in (999, 1024)
        ]
    )


def test_counts_match_reference_across_unicode_planes():
    code_points = [
        code_point
        for code_point in range(1, 0x110000, 397)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_counts(
        [f"a{chr(code_point)}s 1{chr(code_point)}'s" for code_point in code_points]
    )


def test_counts_match_reference_when_full_transition_table_resets_mid_text():
    transducer = TokenTransducer(tokenizer_definition())
    table = TransitionTable(transducer.start, transducer.step, max_states=50)
    assert_counts(
        [generate_text(1, 3000), generate_text(2, 3000)], chunk_bytes=2, table=table
    )


@pytest.mark.parametrize("seed", range(20))
def test_merge_transducer_matches_bpe_counts_for_random_merges(seed):
    rng, tokens, merges = Random(seed), list("ab"), []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    reference_tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    transducer = MergeTransducer(
        [(left.encode(), right.encode()) for left, right in merges]
    )
    text = "".join(rng.choices("ab", k=300))
    state = MergeState()
    total_emitted = 0
    for end, byte in enumerate(text.encode(), start=1):
        state, n_emitted = transducer.step(state, byte)
        total_emitted += n_emitted
        assert total_emitted + state.owed == len(
            reference_tokenizer.encode(text[:end]).ids
        )


@pytest.mark.parametrize("n_chunks", [1, 2, 37, 64])
def test_prefix_scan_matches_sequential_run_of_non_synchronizing_transducer(n_chunks):
    table = TransitionTable(0, lambda state, byte: divmod(state + byte, 7)[::-1])
    chunks = np.random.default_rng(1).integers(0, 256, (n_chunks, 5), np.uint8)
    totals, _ = scan_chunks(table, chunks, table.START)
    assert totals.tolist() == (np.cumsum(chunks.sum(axis=1)) // 7).tolist()


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_counts_all_rows_without_truncation_or_shuffle(spark, rows):
    counts_df = count_tokens(documents(spark, rows))[
        "doc_id", "n_bytes", "n_tokens", "size"
    ]
    assert "Exchange" not in get_physical_plan(counts_df)
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(text)), "size")
        for doc_id, text in rows
    ]
    assert_rows(counts_df, expected)


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    path = tmp_path / "lowering.json"
    lowercase_definition = json.loads(tokenizer_definition()) | {
        "normalizer": {"type": "Lowercase"}
    }
    path.write_text(json.dumps(lowercase_definition))
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), str(path))

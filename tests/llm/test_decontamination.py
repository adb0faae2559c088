"""Test winnowing-based decontamination against a brute-force sliding-window search."""

from random import Random

import pytest

from loadbay.llm.decontamination import (
    OverlapRules,
    benchmark_overlap,
    drop_contaminated,
)
from tests.builders import create_df
from tests.compare import assert_rows, sort_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
)

COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids"]


def benchmark(spark, items):
    return create_df(spark, "item_id bigint, text string", items)


def assert_matches_brute_force(spark, rows, items, rules=OverlapRules()):
    overlap_df = benchmark_overlap(
        documents(spark, rows), benchmark(spark, items), rules
    )
    expected = [
        (doc_id, *brute_force.compute_overlap(text, items, rules.window))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(overlap_df.select(*COLUMNS)) == sort_rows(expected)
    return expected


def test_matches_full_windows_at_any_offset_and_ignores_shorter_spans(spark):
    item_words = generate_text(0, 60).split()
    spans = [
        item_words[start : start + size]
        for size in (12, 13, 30)
        for start in range(61 - size)
    ]
    texts = [
        "X " * (n % 3) + ", ".join(words) + " Y" * (n % 2)
        for n, words in enumerate(spans)
    ]
    overlaps = assert_matches_brute_force(
        spark, list(enumerate(texts)), [(1, " ".join(item_words))]
    )
    assert {n_hit for _, _, n_hit, _ in overlaps} == {0, 13, 30}


@pytest.mark.parametrize("gram", [1, 3, 9])
def test_overlap_is_exact_with_hash_ties_from_small_vocabulary(spark, gram):
    rng = Random(gram)

    def sample_text(max_words):
        return " ".join(
            rng.choices(["a", "B", "é"], [5, 3, 1], k=rng.randint(3, max_words))
        )

    items = [(item_id, sample_text(14)) for item_id in range(12)]
    rows = [(doc_id, sample_text(60)) for doc_id in range(150)] + [(-1, "a " * 300)]
    assert_matches_brute_force(
        spark, rows, [*items, (99, "a " * 40)], OverlapRules(window=7, gram=gram)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_overlap_handles_edge_case_inputs_and_skew(spark):
    passage = generate_text(1, 20)
    items = [
        (1, passage),
        (1, passage),
        (2, None),
        (3, "?!"),
        (None, generate_text(-4, 15)),
        (10, "中文"),
    ]
    items.append((4, " ".join(generate_text(-2, 250_000).split()[-13:])))
    rows = [
        (n, generate_text(n + 10, 30) + f" {passage}" * (n % 3 == 0)) for n in range(90)
    ]
    assert_matches_brute_force(spark, EDGE_CASE_ROWS + rows, items)


def test_applies_five_percent_contamination_threshold_per_row(spark):
    passage = generate_text(1, 13)
    clean_rows = [
        (1, f"{passage} {generate_text(2, 248)}"),
        (2, generate_text(3, 9)),
        (None, None),
        (None, None),
    ]
    docs = documents(
        spark, [*clean_rows, (2, f"{passage} {generate_text(2, 247)}"), (None, passage)]
    )
    result_df = drop_contaminated(docs, benchmark(spark, [(1, passage)]))
    assert_rows(result_df["doc_id", "text"], clean_rows)
    assert_columns_preserved(result_df, docs)


def test_drops_documents_matching_shared_preamble_without_item_ids(spark):
    preamble = generate_text(1, 30)
    items = create_df(
        spark,
        "text string",
        [(f"{preamble} {generate_text(n, 20)}",) for n in range(100, 400)],
    )
    docs = documents(
        spark,
        [(n, generate_text(n + 2, 40) + f" {preamble}" * (n % 2)) for n in range(60)],
    )
    assert_rows(drop_contaminated(docs, items).select("doc_id"), zip(range(0, 60, 2)))


def test_empty_corpus_or_benchmark_has_no_overlap(spark):
    assert_matches_brute_force(spark, [], [(1, "some words")])
    assert_matches_brute_force(spark, [(1, "some words")], [])

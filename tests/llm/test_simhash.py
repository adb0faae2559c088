"""Tests for SimHash fingerprints, anchors and duplicate groups, checked against brute-force pairwise comparison."""

from random import Random

import pytest

from loadbay.llm.simhash.anchors import CoveringCode, find_similarity_edges
from loadbay.llm.simhash.duplicates import drop_near_duplicates, near_duplicate_groups
from tests.builders import create_df
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
)


def flip_random_bits(value, rng, n_bits):
    value ^= sum(1 << bit for bit in rng.sample(range(64), n_bits))
    return (value + 2**63) % 2**64 - 2**63


def assert_same_components(spark, fingerprints, distance, **options):
    fingerprints = sorted(set(fingerprints))
    fingerprints_df = create_df(spark, "fingerprint bigint", zip(fingerprints))
    edges = collect_sorted_rows(
        find_similarity_edges(fingerprints_df, distance, **options)
    )
    reference_pairs = brute_force.find_hamming_pairs(fingerprints, distance)
    assert brute_force.components(fingerprints, edges) == brute_force.components(
        fingerprints, reference_pairs
    )
    return edges, reference_pairs


@pytest.mark.parametrize(
    ("distance", "blocks"), [(4, 2), (4, 3), (0, None), (1, None), (7, None)]
)
def test_components_match_brute_force_at_hamming_distance_threshold(
    spark, distance, blocks
):
    rng = Random(distance)
    centres = [flip_random_bits(0, rng, 32) for _ in range(400)] + [0, -1, -(2**63)]
    neighbours = [
        flip_random_bits(centre, rng, distance + n % 2)
        for n, centre in enumerate(centres)
    ]
    assert_same_components(spark, centres + neighbours, distance, blocks=blocks)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_tiling_skewed_anchor_preserves_components(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = Random(1)
    fingerprints = [flip_random_bits(12345, rng, rng.randint(3, 5)) for _ in range(900)]
    assert_same_components(spark, fingerprints, 4, tile_side=25)


def test_dense_group_produces_far_fewer_edges_than_pairs(spark):
    fingerprints = [flip_random_bits(0, Random(seed), 2) for seed in range(1200)]
    edges, reference_pairs = assert_same_components(spark, fingerprints, 4)
    assert len(edges) < len(reference_pairs) / 20


def test_covering_code_has_radius_one_and_uses_more_anchors_for_larger_inputs():
    small_input_code, large_input_code = (
        CoveringCode.cheapest(count, 4) for count in (10**6, 10**10)
    )
    assert (small_input_code.blocks, large_input_code.blocks) == (3, 2)
    assert all(
        masks[0].bit_count() <= 1
        for code in (small_input_code, large_input_code)
        for masks in code.flips()
    )


def make_near_duplicates(seed, count):
    words = generate_text(seed, 400).split()
    return [
        " ".join([*words[: 7 * n], "edit", *words[7 * n + 1 :]]) for n in range(count)
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_groups_match_brute_force_for_edge_cases_and_near_and_exact_duplicates(spark):
    short_texts = ["a", "A  b", "a b c", "a\x0bb\x0cc\rd", "a b c d e", "a\x1cb"]
    texts = [
        *make_near_duplicates(1, 30),
        *[generate_text(2, 50)] * 40,
        *short_texts,
        *(generate_text(n, 20) for n in range(9)),
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(texts))
    expected = brute_force.find_duplicate_groups(rows)
    assert (
        len({fingerprint for _, fingerprint, group_id in expected if group_id == 0}) > 5
    )
    assert_rows(near_duplicate_groups(documents(spark, rows)), expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 40) for seed in range(4))
    rows = [
        (5, text_a),
        (3, text_a),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (5, text_c),
        (None, text_d),
    ]
    docs = documents(spark, [*rows, (None, text_d), (9, None), (8, " ")])
    deduplicated_df = drop_near_duplicates(docs)
    assert_rows(
        deduplicated_df["doc_id", "text"],
        [(3, text_a), (7, text_b), (5, text_c), (None, text_d), (8, " ")],
    )
    assert_columns_preserved(deduplicated_df, docs)


def test_empty_input_produces_no_groups(spark):
    assert_rows(near_duplicate_groups(documents(spark, [])), [])

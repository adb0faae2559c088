"""Tests for impact-ordered top-k search, checked against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from loadbay.llm.search.impacts import ImpactIndex
from loadbay.llm.search.top_k import VectorIndex, quantise
from loadbay.sources.scratch import scratch_scope
from tests.builders import create_df
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns


def brute_force_top_k(vectors, queries, k):
    ranked = []
    for query_id, query in queries:
        scored = [
            (-math.sumprod(*zip(*zip(query, v), (0, 0))), vec_id)
            for vec_id, v in vectors
        ]
        top_k = sorted(pair for pair in scored if pair[1] != query_id)[:k]
        ranked += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return ranked


def table(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id bigint, vector array<bigint>", rows)
    )


@pytest.mark.parametrize("largest", [0, 1, 30, 1000, 10**8])
@pytest.mark.parametrize("k", [1, 5, 500])
def test_shard_search_returns_exact_top_k_at_any_magnitude(largest, k):
    rng = np.random.default_rng(k)
    ids = rng.permutation(400)
    matrix = rng.integers(-largest, largest + 1, (400, 12))
    matrix[::3] = matrix[0] + rng.integers(0, 2, (134, 12)) * (largest > 30)
    vectors = list(zip(ids.tolist(), matrix.tolist()))
    ((query_indices, match_ids, scores),) = ImpactIndex.of(ids, matrix).search(
        ids[:20], matrix[:20], k
    )
    expected = [
        (query_id, *hit)
        for query_id, _, *hit in brute_force_top_k(vectors, vectors[:20], k)
    ]
    assert (
        list(zip(ids[query_indices].tolist(), match_ids.tolist(), scores.tolist()))
        == expected
    )


def test_segments_are_sorted_by_descending_impact_and_search_terminates_early(
    monkeypatch,
):
    matrix = np.random.default_rng(1).integers(-1, 2, (300, 8))
    matrix[:3] = 60
    index = ImpactIndex.of(np.arange(300), matrix)
    scanned_segments = []
    assert (np.diff(np.abs(index.impacts)) <= 0).all()
    original_method = ImpactIndex._segments
    monkeypatch.setattr(
        ImpactIndex,
        "_segments",
        lambda *a: scanned_segments.extend(a[1]) or original_method(*a),
    )
    _, candidate_rows = index.possible_members(np.array([-1]), matrix[:1], k=2)
    assert candidate_rows.tolist() == [0, 1, 2]
    assert index.ends[max(scanned_segments)] < len(index.postings) / 10


def test_search_raises_when_scores_could_overflow():
    large_vectors = np.full((2, 4), 2**31)
    with pytest.raises(OverflowError):
        list(
            ImpactIndex.of(np.arange(2), large_vectors).search(
                np.arange(2), large_vectors, 1
            )
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sharded_search_handles_edge_cases_and_duplicate_vectors(spark):
    matrix = np.random.default_rng(2).integers(-9, 10, (300, 6))
    matrix[::3] = matrix[0]
    valid_rows = [
        *enumerate(matrix.tolist()),
        (-1, []),
        (-2, [0] * 6),
        (-3, [9] * 8),
        (7, [9, -9]),
    ]
    ignored_rows = [(None, [1] * 6), (-4, None), (-5, [1, None]), valid_rows[0]]
    queries = [row for row in valid_rows if row[0] < 30]
    index = VectorIndex.build(table(spark, valid_rows + ignored_rows), part_size=200)
    assert index.n_shards > 5
    result_df = index.search(table(spark, queries + ignored_rows), k=20)
    assert_rows(result_df, brute_force_top_k(valid_rows, queries, 20))


@pytest.mark.parametrize(("n_vectors", "n_queries"), [(0, 1), (3, 0), (1, 1), (3, 1)])
def test_returns_all_matches_when_k_exceeds_index_size(spark, n_vectors, n_queries):
    rows = [(1, [1]), (2, [-5]), (3, [0])]
    index = VectorIndex.build(table(spark, rows[:n_vectors]))
    result_df = index.search(table(spark, rows[:n_queries]), 9)
    assert_rows(result_df, brute_force_top_k(rows[:n_vectors], rows[:n_queries], 9))


@pytest.mark.parametrize("n_vectors", [0, 100])
def test_saved_index_is_searchable_after_scratch_cleanup(spark, tmp_path, n_vectors):
    rows = list(enumerate(np.random.default_rng(3).integers(-9, 10, (100, 6)).tolist()))
    path = str(tmp_path / "index")
    with scratch_scope(spark):
        VectorIndex.build(table(spark, rows[:n_vectors]), part_size=200).save(path)
    result_df = VectorIndex.load(spark, path).search(table(spark, rows[:5]), k=3)
    assert_rows(result_df, brute_force_top_k(rows[:n_vectors], rows[:5], 3))


def test_quantise_rounds_down_and_returns_null_for_non_finite_input(spark):
    rows = [[0.5, -0.001, 0.999], [], None, [None], [math.nan], [1.0, -math.inf]]
    embeddings = create_df(spark, "id int, embedding array<float>", enumerate(rows))
    actual = collect_sorted_rows(embeddings.select("id", quantise("embedding", 64)))
    assert [vector for _, vector in actual] == [
        [32, -1, 63],
        [],
        None,
        None,
        None,
        None,
    ]

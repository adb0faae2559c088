"""Tests comparing connected components, nearest neighbours and key discovery with brute force."""

import math
import random
from functools import cache
from itertools import combinations, pairwise

import pytest

from loadbay.operators.clusters import connected_components
from loadbay.operators.keys import find_minimal_keys
from loadbay.operators.matching import match_nearest_site, match_nearest_spelling
from tests.builders import create_df
from tests.compare import assert_rows


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain_nodes = random.Random(1).sample(range(300), 300)
    star_edges = [(1000, leaf) for leaf in range(900, 1200)]
    edges = [*pairwise(chain_nodes), *star_edges, (-1, -2), (-2, -1), (5000, 5000)]
    components = [chain_nodes, range(900, 1200), [-1, -2]]
    assert_rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges)),
        [
            (node, min(members), len(members))
            for members in components
            for node in members
        ],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_connected_components_handles_high_degree_node_without_broadcast(spark):
    star_edges = [(leaf, 0) for leaf in range(1, 1000)]
    pairs = [(-n, n) for n in range(1000, 3000)]
    expected = [(node, 0, 1000) for node in range(1000)]
    expected += [(node, pair[0], 2) for pair in pairs for node in pair]
    assert_rows(
        connected_components(
            create_df(spark, "a bigint, b bigint", star_edges + pairs)
        ),
        expected,
    )


@cache
def edit_distance(one, other):
    if not one or not other:
        return len(one) + len(other)
    substitution_cost = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost,
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


def test_fuzzy_match_finds_nearest_spelling_within_max_distance(spark):
    rng = random.Random(2)

    def random_place():
        return tuple(
            "".join(rng.choices("añ|😀", k=rng.randint(0, 6))) for _ in range(2)
        )

    reference_rows = [(*random_place(), label) for label in range(120)]
    probes = {random_place() for _ in range(250)}
    expected = []
    for probe in probes:
        distance, label = min(
            (sum(map(edit_distance, probe, row)), row[2]) for row in reference_rows
        )
        expected.append(
            (*probe, label, distance) if distance <= 2 else (*probe, None, None)
        )
    matches_df = match_nearest_spelling(
        create_df(spark, "p string, t string", probes),
        create_df(spark, "p string, t string, label int", reference_rows),
        ["p", "t"],
        "label",
        max_distance=2,
    )
    assert_rows(matches_df, expected)


def test_finds_nearest_site_at_any_distance(spark):
    rng = random.Random(3)

    def random_point():
        extent = rng.choice([0.5, 5, 50, 999])
        return rng.uniform(-extent, extent), rng.uniform(-extent, extent)

    sites = [(*random_point(), label) for label in range(40)]
    sites.append((*sites[0][:2], 99))
    points = [random_point() for _ in range(400)]
    matches_df = match_nearest_site(
        create_df(spark, "x double, y double", points),
        create_df(spark, "x double, y double, label int", sites),
        ("x", "y"),
        "label",
        "nearest",
    )
    nearest = {
        point: min((math.dist(point, site[:2]), site[2]) for site in sites)
        for point in points
    }
    assert_rows(matches_df, [(*point, label) for point, (_, label) in nearest.items()])


@pytest.mark.parametrize("copies", [0, 1])
def test_finds_all_minimal_keys(spark, copies):
    rng, columns = random.Random(4), "abcdef"
    rows = [dict(zip(columns, rng.choices([None, 1, 2, 3, 4], k=6))) for _ in range(14)]
    rows += rows[:copies]
    superkeys = [
        set(key)
        for size in range(1, 7)
        for key in combinations(columns, size)
        if len({tuple(row[column] for column in key) for row in rows}) == len(rows)
    ]
    minimal_keys = sorted(
        tuple(sorted(key)) for key in superkeys if not any(k < key for k in superkeys)
    )
    df = create_df(
        spark,
        ", ".join(f"{column} int" for column in columns),
        [r.values() for r in rows],
    )
    assert find_minimal_keys(df, list(columns)) == minimal_keys
    assert bool(minimal_keys) != bool(copies)

"""Check the key membership operators against Python set semantics."""

import random

import pytest

from loadbay.operators import membership
from tests.builders import create_df
from tests.compare import assert_rows

# Boundary values for int64 and bitmap words, plus dense and sparse ID ranges.
IDS = [
    None,
    -(2**63),
    2**63 - 1,
    -65,
    -64,
    -1,
    63,
    64,
    127,
    *range(200),
    *range(0, 10**12, 10**10),
]


def sample_ids(seed, count=400):
    rng = random.Random(seed)
    return [None, *rng.choices(IDS, k=count), *[seed] * (count // 2)]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_feed_is_split_into_new_and_loaded_rows(spark):
    feed_ids = [*sample_ids(1), *IDS]
    target_ids = sample_ids(2)
    feed_df, target_df = (
        create_df(spark, "id bigint", zip(ids)) for ids in (feed_ids, target_ids)
    )
    expected_loaded = [
        (key,) for key in feed_ids if key is not None and key in target_ids
    ]
    expected_new = [(key,) for key in feed_ids if (key,) not in expected_loaded]
    assert_rows(membership.filter_new_rows(feed_df, target_df, "id"), expected_new)
    assert_rows(membership.loaded_rows(feed_df, target_df, "id"), expected_loaded)
    assert_rows(membership.count_keys(feed_df, "id"), [(len(set(IDS)) - 1,)])

    watched_ids = sample_ids(3)
    new_df, loaded_df = membership.split_snapshot(
        feed_df,
        target_df,
        "id",
        watched=create_df(spark, "id bigint", zip(watched_ids)),
    )
    assert_rows(
        new_df,
        [(key, key is not None and key in watched_ids) for (key,) in expected_new],
    )
    assert_rows(loaded_df, expected_loaded)


@pytest.mark.parametrize("limit", ["-1", "1000"])
@pytest.mark.parametrize(
    "held", [[], sample_ids(2), IDS[:3]], ids=["none", "some", "extremes"]
)
def test_key_set_splits_matched_and_unmatched_rows(spark, settings, limit, held):
    settings({membership.BROADCAST_SETTING: limit})
    df = create_df(spark, "id bigint", zip(IDS))
    key_set = membership.KeySet(create_df(spark, "id bigint", zip(held)), "id")
    matched_ids = [key for key in IDS if key is not None and key in held]
    assert_rows(key_set.select(df), zip(matched_ids))
    assert_rows(key_set.reject(df), [(key,) for key in IDS if key not in matched_ids])


@pytest.mark.parametrize("on", [["name", "number"], ["number", "name"]])
def test_composite_key_containing_null_never_matches(spark, on):
    schema = "name string, number int"
    child_df = create_df(
        spark, schema, [("a", 1), ("a", 2), ("b", 1), (None, 1), ("a", None)]
    )
    parent_df = create_df(spark, schema, [("a", 1), ("a", 1), (None, 1), ("a", None)])
    unmatched_keys = [("a", 2), ("b", 1), (None, 1), ("a", None)]
    assert_rows(membership.filter_new_rows(child_df, parent_df, on), unmatched_keys)
    flagged_df = membership.mark_in_dimension(child_df, on, known=parent_df)
    assert_rows(
        flagged_df, [("a", 1, True), *[(*key, False) for key in unmatched_keys]]
    )

"""Tests for row numbering and window functions across slices, checked against a sorted list."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc

from loadbay.operators import windows
from loadbay.operators.ordering import SLICE, number_rows
from loadbay.operators.windows import OrderedGroups, with_previous_in_log
from tests.builders import create_df
from tests.compare import assert_rows, sort_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def events():
    """Return skewed (key, unique position) pairs: about 50% have key 0 and 25% a null key."""
    rng = random.Random(1)
    positions = rng.sample(range(-500, 1500), 600)
    return [
        (rng.choice([0, 0, None, rng.randint(1, 40)]), position)
        for position in positions
    ]


def positions_by_key(events):
    for key, rows in groupby(sort_rows(events), key=lambda row: row[0]):
        yield key, [position for _, position in rows]


def test_row_numbers_are_consecutive_with_duplicate_rows(spark, events):
    keys = [row[:1] for row in events]
    numbered_df = number_rows(
        create_df(spark, "key int", keys), ["key"], "number", start=5
    )
    assert_rows(
        numbered_df,
        [(number, *row) for number, row in enumerate(sort_rows(keys), start=5)],
    )


def test_row_numbers_are_stable_across_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this attempt is lost")

    df = spark.range(500, numPartitions=3).mapInArrow(fail_first_attempt, "id bigint")
    numbered_df = number_rows(df, [desc("id")], "number")
    assert_rows(numbered_df, [(500 - key, key) for key in range(500)])


def test_window_functions_span_slices_of_large_group(spark, events):
    groups = OrderedGroups.of(
        create_df(spark, "key int, at bigint", events), ["key"], ["at"]
    )
    assert groups.sliced.where("key = 0").select(SLICE).distinct().count() > 2
    position = col("at")
    windowed = groups.with_columns(before=windows.sliced_lag(position)).with_columns(
        after=windows.sliced_lead(position),
        so_far=windows.running_total(position),
        total=windows.group_total(position),
    )
    expected = [
        (key, *row, sum(positions))
        for key, positions in positions_by_key(events)
        for row in zip(
            positions, [None, *positions], [*positions[1:], None], accumulate(positions)
        )
    ]
    assert_rows(windowed.rows, expected)


@pytest.mark.parametrize("block_bits", [0, 4, 16])
def test_finds_previous_record_across_block_boundaries(spark, events, block_bits):
    df = create_df(spark, "key int, at bigint", events)
    expected = [
        (key, *row)
        for key, positions in positions_by_key(events)
        for row in zip(positions, [None, *positions])
    ]
    assert_rows(
        with_previous_in_log(df, ["key"], "at", col("at"), "was", block_bits), expected
    )

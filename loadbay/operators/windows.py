"""Window functions that scale to large or skewed groups.

Spark sorts each window partition in a single task. This module sorts rows globally by group and
order columns, so a large group can span several slices (range partitions). Windows are evaluated
per slice, and one summary row per slice propagates results across slice boundaries::

    OrderedGroups.of(events, ["user"], ["time"]).with_columns(spent=running_total(amount)).rows
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from loadbay.operators.ordering import POSITION, SLICE, sort_into_slices
from loadbay.sources.scratch import materialize

BLOCK_BITS = 16

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function evaluated over slices in three steps.

    Attributes:
        summary: Partial aggregate of a group's rows in one slice.
        across: Computes a slice's carry-in value from the summaries and a window over the slices.
        within: Computes a row's result from the carry-in (or null) and a window over its slice.
    """

    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    within: Callable[[Column, WindowSpec], Column]


def sliced_lag(value: Column) -> SlicedWindowFunction:
    """Return a lag of the non-null ``value``; the result is null on a group's first row."""
    return SlicedWindowFunction(
        max_by(value, POSITION),
        lambda last_value, window: lag(last_value).over(window),
        lambda carry, window: coalesce(lag(value).over(window), carry),
    )


def sliced_lead(value: Column) -> SlicedWindowFunction:
    """Return a lead of the non-null ``value``; the result is null on a group's last row."""
    return SlicedWindowFunction(
        min_by(value, POSITION),
        lambda first_value, window: lead(first_value).over(window),
        lambda carry, window: coalesce(lead(value).over(window), carry),
    )


def running_total(amount: Column) -> SlicedWindowFunction:
    """Return a per-group cumulative sum of a non-null integer, including the current row."""
    return SlicedWindowFunction(
        F.sum(amount),
        lambda subtotal, w: F.sum(subtotal).over(w.rowsBetween(_START, -1)),
        lambda carry, w: F.sum(amount).over(w.rowsBetween(_START, 0))
        + zeroifnull(carry),
    )


def group_total(amount: Column) -> SlicedWindowFunction:
    """Return a sum of a non-null integer over all rows in the group."""

    def sum_all(value: Column, window: WindowSpec) -> Column:
        return F.sum(value).over(window.rowsBetween(_START, _END))

    return SlicedWindowFunction(
        F.sum(amount),
        sum_all,
        lambda carry, window: coalesce(carry, sum_all(amount, window)),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Materialized rows sorted by group and position. All windows over them share one shuffle."""

    sliced: DataFrame
    keys: Sequence[str]
    split_groups: Sequence[int]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> OrderedGroups:
        """Sort and materialize the rows, and find the hashes of groups that span slices.

        Without keys, the whole table is one group. Collects one row per slice to the driver.
        """
        sliced = materialize(sort_into_slices(df, [*keys, *order_by]))
        key_hash = _group_hash(keys)
        bounds = sliced.groupBy(SLICE).agg(
            min_by(key_hash, POSITION).alias("opens"),
            max_by(key_hash, POSITION).alias("closes"),
        )
        adjacent_slices = pairwise(sorted(bounds.collect()))
        split_hashes = {
            prev.closes for prev, curr in adjacent_slices if prev.closes == curr.opens
        }
        return cls(sliced, keys, sorted(split_hashes))

    @property
    def rows(self) -> DataFrame:
        """The rows with any added columns, without the internal slice and position columns."""
        return self.sliced.drop(SLICE, POSITION)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows; subsequent windows operate on the filtered result."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **functions: SlicedWindowFunction) -> OrderedGroups:
        """Add a column for each named window function."""
        slice_window = Window.partitionBy(*self.keys, SLICE).orderBy(POSITION)
        results = {
            name: fn.within(col(name), slice_window) for name, fn in functions.items()
        }
        return replace(self, sliced=self._hand_over(functions).withColumns(results))

    def _hand_over(self, functions: Mapping[str, SlicedWindowFunction]) -> DataFrame:
        """Add a column per named function with the group's carry-in value from other slices."""
        if not self.split_groups:
            return self.sliced.withColumns(dict.fromkeys(functions, lit(None)))
        window = Window.partitionBy(*self.keys).orderBy(SLICE)
        join_key = struct(*self.keys, SLICE)
        carry = (
            self.sliced.where(_group_hash(self.keys).isin(self.split_groups))
            .groupBy(*self.keys, SLICE)
            .agg(*[fn.summary.alias(name) for name, fn in functions.items()])
            .select(
                join_key.alias("_part"),
                *[
                    fn.across(col(name), window).alias(name)
                    for name, fn in functions.items()
                ],
            )
        )
        # Safe to broadcast: only a slice's first and last groups can be split, so two rows at most.
        return self.sliced.join(
            broadcast(carry), join_key == col("_part"), "left"
        ).drop("_part")


def with_previous_in_log(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value: Column,
    output_col: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add the non-null ``value`` of the key's previous row, ordered by unique integer log position.

    Unique positions make range sampling unnecessary: a block of ``2 ** block_bits`` positions holds
    at most that many rows. The lag is computed within each block, then across the blocks' boundary
    rows, so even a hot key covering a third of the log sends only two rows per block to one task.
    """
    block = shiftright(position, block_bits)
    block_w = Window.partitionBy(*keys, block).orderBy(position)
    is_inner = (
        lag(position).over(block_w).isNotNull()
        & lead(position).over(block_w).isNotNull()
    )
    lagged = df.withColumns(
        {output_col: lag(value).over(block_w), "_inner": when(is_inner, block)}
    )
    boundary_w = Window.partitionBy(*keys, "_inner").orderBy(position)
    return lagged.withColumn(
        output_col, coalesce(output_col, lag(value).over(boundary_w))
    ).drop("_inner")


def _group_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0)

"""Exact order statistics for groups of any size.

Spark's exact ``percentile`` holds every distinct value of a group in one task's memory. Here the
values are counted, and a distributed running total determines each value's rank range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from loadbay.operators.windows import OrderedGroups, group_total, running_total


def rank_values(counts: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Rank values within groups, given the row count ``n`` per group and distinct value.

    ``last_rank`` is the 1-based rank of the value's last row among the group's ``n_values``
    non-null values. Nulls do not contribute to the ranks.
    """
    weight = when(isnull(value_col), 0).otherwise(col("n"))
    groups = OrderedGroups.of(counts, by, [value_col])
    return groups.with_columns(
        last_rank=running_total(weight), n_values=group_total(weight)
    ).rows


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate ``rank_values`` output to the group's value at the given rank."""
    return F.min(when(col("last_rank") >= rank, col(value_col)))


def interpolated_percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``rank_values`` output to a linearly interpolated percentile."""
    scaled_index = f"(n_values - 1) * {percent}"
    lower = value_at_rank(value_col, expr(f"{scaled_index} div 100 + 1"))
    upper = value_at_rank(value_col, expr(f"({scaled_index} + 99) div 100 + 1"))
    return lower + (upper - lower) * expr(f"max({scaled_index} % 100) / 100")

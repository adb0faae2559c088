"""Row counts and count reconciliation checks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from loadbay.errors import CountMismatchError


def union_all(tables: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more tables by column name; ``fill_missing`` fills absent columns with null."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), tables)


def count_rows_per_table(**tables: DataFrame) -> DataFrame:
    """Count all tables in a single job, returning one row with a column named after each table."""
    tagged = union_all(
        df.selectExpr(f"'{name}' AS _table") for name, df in tables.items()
    )
    return tagged.selectExpr(
        *[f"count_if(_table = '{name}') AS `{name}`" for name in tables]
    )


def require_equal_counts(**counts: int) -> None:
    """Raise ``CountMismatchError`` unless all the named counts are equal."""
    if len(set(counts.values())) > 1:
        raise CountMismatchError(f"row counts differ: {counts}")


def require_full_snapshot(
    snapshot: DataFrame, n_missing: int, n_stored: int, max_missing_ratio: float
) -> None:
    """Raise if a snapshot looks truncated: it is missing too many stored rows, or is empty."""
    if n_missing > max_missing_ratio * n_stored or (n_missing and snapshot.isEmpty()):
        raise CountMismatchError(
            f"the snapshot lacks {n_missing} of {n_stored} stored rows"
        )


def count_both_sides(
    left: DataFrame, right: DataFrame, group_by: Sequence[Column | str]
) -> DataFrame:
    """Return row counts ``n_left`` and ``n_right`` per group on either side, including null keys.

    Equivalent to two aggregations and a null-safe full outer join, but needs only one shuffle.
    """
    tagged = left.select(*group_by, lit(True).alias("_left")).unionByName(
        right.select(*group_by, lit(False).alias("_left"))
    )
    return tagged.groupBy(*tagged.columns[:-1]).agg(
        count_if("_left").alias("n_left"), count_if(~col("_left")).alias("n_right")
    )

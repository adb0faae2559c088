"""Global row numbering and top-N selection without moving a table into a single partition.

An unpartitioned ``row_number`` sorts the whole table in one task. Here the data is range-partitioned
into slices, and each slice's row numbers are offset by the row counts of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from loadbay.sources.scratch import materialize

SLICE = "_slice"
POSITION = "_position"


def sort_into_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally and add each row's slice (partition ID) and position.

    Materialize the result before use: Spark samples the range boundaries, so the plan is
    nondeterministic. Ties are broken by input partition, which lets a large group of equal rows
    span several slices.
    """
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    return sorted_df.drop("_origin").withColumns(
        {SLICE: spark_partition_id(), POSITION: monotonically_increasing_id()}
    )


def number_slices(
    materialized_df: DataFrame, output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a consecutive row number column to the materialized output of ``sort_into_slices``.

    Collects one row per slice to the driver.
    """
    slices = materialized_df.groupBy(SLICE).agg(F.min(POSITION), count("*")).collect()
    offsets = [0] * (max((row[SLICE] for row in slices), default=0) + 1)
    for slice_id, first_position, row_count in sorted(slices):
        offsets[slice_id] = start - first_position
        start += row_count
    number_expr = (
        f"{POSITION} + array({', '.join(map(str, offsets))})[{SLICE}] AS `{output_col}`"
    )
    return materialized_df.selectExpr(number_expr, f"* EXCEPT ({SLICE}, {POSITION})")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers in sort order, beginning at ``start``."""
    return number_slices(materialize(sort_into_slices(df, order_by)), output_col, start)


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows with their ranks. Each task retains at most ``n`` rows."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )

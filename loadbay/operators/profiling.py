"""Exact column profiling: ranges, percentiles, formats, frequencies and drift.

Every profile starts from row counts per column and value. Counts are partially aggregated before
the shuffle, so a heavily skewed value costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lit,
    try_divide,
    when,
)

from loadbay.functions.numbers import total
from loadbay.functions.spread import EXACT_DECIMAL_TYPE
from loadbay.functions.text import shape_of
from loadbay.operators.counts import union_all
from loadbay.operators.quantiles import interpolated_percentile, rank_values
from loadbay.sources.scratch import materialize

PERCENTILES = (25, 50, 75, 99)


def aggregate_by_column_and_value(
    df: DataFrame, columns: Sequence[str], value_type: str, **aggregates: Column
) -> DataFrame:
    """Group by each column in one scan, returning ``column_name``, ``value`` and the aggregates.

    Values are grouped in their original types and cast to ``value_type`` only afterwards.
    """
    column_name = coalesce(*[when(grouping(name) == 0, name) for name in columns])
    value = coalesce(*[col(name).try_cast(value_type) for name in columns])
    aggregated_df = df.groupingSets([[name] for name in columns], *columns).agg(
        column_name.alias("_column_name"),
        *[aggregate.alias(f"_{name}") for name, aggregate in aggregates.items()],
    )
    return aggregated_df.select(
        col("_column_name").alias("column_name"),
        value.alias("value"),
        *[col(f"_{name}").alias(name) for name in aggregates],
    )


def profile_columns(
    tables: Mapping[str, DataFrame], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute null and distinct counts, min, max, mean and exact percentiles for every column."""
    counts = union_all(
        aggregate_by_column_and_value(df, df.columns, "double", n=count("*"))
        .transform(_pad_with_zero_counts, df.columns, "n")
        .withColumn("table_name", lit(table_name))
        for table_name, df in tables.items()
    )
    group_cols = ["table_name", "column_name"]
    value = col("value")
    n = col("n")
    return (
        rank_values(counts, group_cols, "value")
        .groupBy(*group_cols)
        .agg(
            F.sum(n).alias("n_rows"),
            total(when(value.isNull(), n)).alias("n_nulls"),
            count(value).alias("n_distinct"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            try_divide(F.sum(value * n), F.max("n_values")).alias("mean_value"),
            *[interpolated_percentile("value", p).alias(f"p{p}") for p in percentiles],
        )
    )


def text_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each text column's format patterns with their row count, share and an example."""
    return (
        aggregate_by_column_and_value(df, columns, "string", n=count("*"))
        .groupBy("column_name", shape_of("value").alias("pattern"))
        .agg(F.sum("n").alias("n_rows"), F.min("value").alias("example"))
        .transform(_with_column_totals, table_rows=F.sum("n_rows"))
        .selectExpr(
            "column_name",
            "pattern",
            "n_rows",
            "n_rows / table_rows AS share",
            "example",
        )
    )


def profile_value_frequencies(
    df: DataFrame, columns: Sequence[str], factor: int = 10
) -> DataFrame:
    """Compute each value's count and share, and label it common, rare or normal.

    A common or rare value has a count over ``factor`` times above or below its column's mean count.
    """
    # Cross-multiply so that rounding cannot misclassify a count exactly at a threshold.
    scaled_count = col("n_rows").cast(EXACT_DECIMAL_TYPE) * col("n_values")
    table_rows = col("table_rows")
    frequency_label = (
        when(scaled_count > table_rows * factor, "common")
        .when(scaled_count * factor < table_rows, "rare")
        .otherwise("normal")
    )
    return (
        aggregate_by_column_and_value(df, columns, "string", n_rows=count("*"))
        .transform(_with_column_totals, table_rows=F.sum("n_rows"), n_values=count("*"))
        .select(
            "column_name",
            col("value").alias("value_text"),
            "n_rows",
            (col("n_rows") / table_rows).alias("share"),
            frequency_label.alias("mark"),
        )
    )


def measure_drift(
    old_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's total variation distance and count its added and removed values."""
    combined_df = old_df.select(*features, lit(True).alias("_old")).unionByName(
        new_df.select(*features, lit(False).alias("_old"))
    )
    counts = aggregate_by_column_and_value(
        combined_df,
        features,
        "string",
        n_old=count_if("_old"),
        n_new=count_if(~col("_old")),
    )
    n_old, n_new = col("n_old"), col("n_new")
    distance = (
        F.sum(F.abs(try_divide(n_old, "all_old") - try_divide(n_new, "all_new"))) / 2
    )
    return (
        materialize(counts)
        .transform(_pad_with_zero_counts, features, "n_old", "n_new")
        .transform(_with_column_totals, all_old=F.sum(n_old), all_new=F.sum(n_new))
        .groupBy(col("column_name").alias("feature"))
        .agg(
            # Floating-point error can push the sum slightly above 1.
            when(distance > 1, 1).otherwise(distance).alias("distance"),
            count_if((n_old == 0) & (n_new > 0)).alias("n_new_values"),
            count_if((n_new == 0) & (n_old > 0)).alias("n_gone_values"),
        )
    )


def _with_column_totals(counts: DataFrame, **totals: Column) -> DataFrame:
    """Join per-column aggregates onto the counts, broadcasting one row per profiled column."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in totals.items()]
    return counts.join(
        broadcast(counts.groupBy("column_name").agg(*agg_exprs)), "column_name"
    )


def _pad_with_zero_counts(
    counts: DataFrame, columns: Sequence[str], *counters: str
) -> DataFrame:
    """Append a zero-count row per column so that empty tables still appear in the profile."""
    names_df = counts.sparkSession.tvf.explode(lit(list(columns))).toDF("column_name")
    zero_counts = names_df.withColumns(dict.fromkeys(counters, lit(0)))
    return counts.unionByName(zero_counts, allowMissingColumns=True)

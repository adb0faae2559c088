"""Approximate profiling with fixed-size sketches, for tables too large to shuffle."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_set,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from loadbay.functions.numbers import total
from loadbay.functions.randomness import uniform
from loadbay.functions.text import as_text
from loadbay.operators.counts import union_all
from loadbay.operators.joins import lookup
from loadbay.operators.profiling import PERCENTILES
from loadbay.sources.scratch import materialize

# 2**15 HyperLogLog registers give a standard error near 0.6% in at most 32 kB.
DISTINCT_SKETCH_BITS = 15
# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
# At this sample size, a containment estimate has a standard error of at most 1.1%.
CONTAINMENT_SAMPLE = 2000
# Sketches from up to a million tasks are merged into this many groups before the final merge.
MERGE_GROUPS = 1000


@dataclass(frozen=True)
class Sketch:
    """A two-stage aggregate: ``build`` creates partial sketches; ``finish`` yields the estimate."""

    build: Column
    finish: Callable[[Column], Column]


def value_count(value: Column) -> Sketch:
    """Count non-null values exactly."""
    return Sketch(count(value), total)


def distinct_count(value: Column) -> Sketch:
    """Estimate the number of distinct non-null values with HyperLogLog."""
    return Sketch(
        hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), DISTINCT_SKETCH_BITS),
        lambda partials: hll_sketch_estimate(hll_union_agg(partials)),
    )


def quantiles(value: Column, probabilities: Sequence[float]) -> Sketch:
    """Estimate an array of quantiles at the given probabilities, or null if there are no values."""

    def merge_and_estimate(partials: Column) -> Column:
        merged = kll_merge_agg_double(partials, QUANTILE_SKETCH_SIZE)
        estimates = kll_sketch_get_quantile_double(merged, lit(list(probabilities)))
        return when(kll_sketch_get_n_double(merged) > 0, estimates)

    return Sketch(
        kll_sketch_agg_double(value.cast("double"), QUANTILE_SKETCH_SIZE),
        merge_and_estimate,
    )


def frequent_items(value: Column, k: int, n_counters: int) -> Sketch:
    """Estimate the ``k`` most frequent values as an array of string ``item`` and ``count``.

    The count error is at most ``3.5 / n_counters`` of the row count, regardless of row order.
    """

    def format_item(entry: Column) -> Column:
        return struct(
            as_text(entry["item"]).alias("item"), entry["count"].alias("count")
        )

    def merge_and_estimate(partials: Column) -> Column:
        merged = call_function("approx_top_k_combine", partials, lit(n_counters))
        return transform(
            call_function("approx_top_k_estimate", merged, lit(k)), format_item
        )

    return Sketch(
        call_function("approx_top_k_accumulate", value, lit(n_counters)),
        merge_and_estimate,
    )


def compute_sketch_estimates(
    df: DataFrame, sketches: Mapping[str, Sketch]
) -> DataFrame:
    """Compute all named estimates in one scan, returning one row, or no rows for empty input.

    Sketches are merged in two stages so that no single task has to read all of them.
    """
    groups = df.groupBy(pmod(spark_partition_id(), MERGE_GROUPS))
    partials = groups.agg(
        *[sketch.build.alias(name) for name, sketch in sketches.items()]
    )
    estimates = [
        sketch.finish(col(name)).alias(name) for name, sketch in sketches.items()
    ]
    # Without a grouping key, empty partitions emit empty sketches that break approx_top_k_combine.
    return partials.groupBy(lit(True).alias("_all")).agg(*estimates).drop("_all")


def approx_profile(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Profile numeric columns with non-null counts, approximate distinct counts and percentiles."""
    sketches, profiles = {}, []
    for name in columns:
        sketches[f"{name}_values"] = value_count(col(name))
        sketches[f"{name}_distinct"] = distinct_count(col(name))
        sketches[f"{name}_points"] = quantiles(
            col(name), [p / 100 for p in percentiles]
        )
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                col(f"{name}_values").alias("n_values"),
                col(f"{name}_distinct").alias("approx_distinct"),
                *[
                    col(f"{name}_points")[i].alias(f"p{p}")
                    for i, p in enumerate(percentiles)
                ],
            )
        )
    # An all-null row affects no estimate and ensures that an empty table still gets a profile.
    null_row_df = df.sparkSession.range(1, numPartitions=1).select()
    padded_df = df.select(*columns).unionByName(null_row_df, allowMissingColumns=True)
    return compute_sketch_estimates(padded_df, sketches).select(
        inline(array(*profiles))
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return all non-null values in at least ``min_share`` of the rows, and none below half that.

    The sketch is sized for an error below ``min_share / 4``, with the cutoff midway between the
    two thresholds.
    """
    k = math.ceil(2 / min_share) + 1
    n_counters = math.ceil(40 / min_share)
    sketches = {name: frequent_items(col(name), k, n_counters) for name in columns}
    return (
        compute_sketch_estimates(
            df.select(*columns), {"_n_rows": value_count(lit(1)), **sketches}
        )
        .unpivot("_n_rows", list(columns), "column_name", "items")
        .select(
            "_n_rows", "column_name", inline("items").alias("value_text", "approx_rows")
        )
        .where(isnotnull("value_text"))
        .where(col("approx_rows") >= 0.75 * min_share * col("_n_rows"))
        .drop("_n_rows")
    )


def build_distinct_sketches(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Build a mergeable HLL ``sketch`` per group, skipping rows with a null group key or value."""
    sketch = hll_sketch_agg(value_col, DISTINCT_SKETCH_BITS).alias("sketch")
    return df.dropna(subset=[*by, value_col]).groupBy(*by).agg(sketch)


def merge_sketches(
    existing_df: DataFrame, new_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Merge two tables of HLL sketches by group. The merge is idempotent."""
    return (
        existing_df.unionByName(new_df)
        .groupBy(*by)
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_distinct(
    sketches: DataFrame, by: Sequence[str], output_col: str
) -> DataFrame:
    """Estimate distinct counts over a cube of ``by``, where a null group key means "all"."""
    return sketches.cube(*by).agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias(output_col)
    )


def approx_containment(
    tables: Mapping[str, DataFrame],
    at_least: float = 0.8,
    sample_size: int = CONTAINMENT_SAMPLE,
) -> DataFrame:
    """Find approximate inclusion dependencies between integer columns of different tables.

    About ``sample_size`` distinct values per column are sampled by hash and matched against all
    values of the other columns. Sampling is the only source of error, so the estimate holds for a
    small child in a huge parent, where sketch intersection fails. Only sampled values are shuffled.
    """
    cardinalities = union_all(
        _unpivot_columns(table_name, _estimate_column_cardinalities(df))
        for table_name, df in tables.items()
    )
    n_distinct = dict(cardinalities.collect())

    def sample_column(table_name: str, name: str) -> Column:
        rate = sample_size / max(1, n_distinct[f"{table_name}.{name}"])
        return when(uniform("containment", name) < rate, col(name)).alias(name)

    sampled_values = union_all(
        _unpivot_columns(
            table_name,
            df.select(*[sample_column(table_name, name) for name in df.columns]),
        )
        for table_name, df in tables.items()
    )
    samples = materialize(
        sampled_values.groupBy("value").agg(collect_set("column").alias("children"))
    )
    all_values = union_all(
        _unpivot_columns(table_name, df) for table_name, df in tables.items()
    )
    matched_values = lookup(
        all_values, samples.select("value"), "value", "left_semi"
    ).distinct()
    # A column contains its entire sample, so its maximum match count equals its sample size.
    containment = col("count") / F.max("count").over(Window.partitionBy("child_column"))
    return (
        lookup(matched_values, samples, "value", "inner")
        .select(
            explode("children").alias("child_column"),
            col("column").alias("parent_column"),
        )
        .groupBy("child_column", "parent_column")
        .count()
        .select(
            "child_column", "parent_column", containment.alias("approx_containment")
        )
        .where(col("approx_containment") >= at_least)
        .where("split_part(child_column, '.', 1) != split_part(parent_column, '.', 1)")
    )


def _estimate_column_cardinalities(df: DataFrame) -> DataFrame:
    sketches = {name: hll_sketch_agg(col(name).cast("bigint")) for name in df.columns}
    return df.agg(
        *[hll_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()]
    )


def _unpivot_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot a table into ``column`` and ``value`` pairs, dropping null values."""
    stack_args = ", ".join(
        f"'{table_name}.{name}', bigint(`{name}`)" for name in df.columns
    )
    unpivoted_df = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column, value)"
    )
    return unpivoted_df.where("value IS NOT NULL")

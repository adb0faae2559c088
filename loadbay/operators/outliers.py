"""Per-group outlier detection: the sigma rule, iterative sigma clipping and IQR fences.

Group statistics are aggregated and joined back rather than computed over a window, so a skewed
group is never shuffled into a single task. Measures must be integers or decimals.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType, IntegralType

from loadbay.functions.logic import eval_without_codegen
from loadbay.functions.spread import bounds, exact_sums, spread
from loadbay.operators.counts import union_all
from loadbay.operators.joins import lookup
from loadbay.operators.quantiles import rank_values, value_at_rank
from loadbay.sources.scratch import materialize, materialize_result

SIGMAS = 3
IQR_MULTIPLIER = Decimal("1.5")


def group_mean_stddev(df: DataFrame, by: str, measures: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``<measure>_mean`` and the population ``<measure>_stddev`` per group."""
    statistics = [
        (col("spreads")[index][stat] / 10 ** _get_decimal_scale(df, measure)).alias(
            f"{measure}_{stat}"
        )
        for index, measure in enumerate(measures)
        for stat in ("mean", "stddev")
    ]
    return _compute_spread_stats(df, by, measures).select(by, "n_rows", *statistics)


def compute_sigma_limits(
    df: DataFrame, by: str, measures: Sequence[str], sigmas: int = SIGMAS
) -> DataFrame:
    """Compute ``n_rows``, ``<measure>_low`` and ``<measure>_high`` for each non-null group.

    Values within the limits are non-negative and at most ``sigmas`` population standard deviations
    from the mean.
    """
    limits = []
    for index, measure in enumerate(measures):
        interval = col("ranges")[index]
        scale = _get_decimal_scale(df, measure)
        for suffix, bound in {
            "low": greatest(interval["low"], lit(0)),
            "high": interval["high"],
        }.items():
            limits.append(_from_unscaled(bound, scale).alias(f"{measure}_{suffix}"))
    return (
        _compute_spread_stats(df.where(isnotnull(by)), by, measures)
        .withColumn("ranges", transform("spreads", lambda stats: bounds(stats, sigmas)))
        .select(by, "n_rows", *limits)
    )


def is_outside_limits(measure: str) -> Column:
    """Return a non-null outlier flag for rows joined to the output of ``compute_sigma_limits``."""
    return expr(f"(`{measure}` BETWEEN `{measure}_low` AND `{measure}_high`) IS FALSE")


def find_iqr_outliers(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Return rows more than 1.5 IQRs below their group's ``q1`` or above its ``q3``."""
    counts = (
        df.dropna(subset=[*by, measure])
        .groupBy(*by, measure)
        .agg(count("*").alias("n"))
    )
    quartiles = (
        rank_values(counts, by, measure)
        .groupBy(*by)
        .agg(
            value_at_rank(measure, expr("(n_values + 3) div 4")).alias("q1"),
            value_at_rank(measure, expr("(3 * n_values + 3) div 4")).alias("q3"),
        )
    )
    q1, q3 = col("q1"), col("q3")
    margin = (q3 - q1) * lit(IQR_MULTIPLIER)
    joined_df = lookup(df, materialize(quartiles), by, "inner")
    return joined_df.where(~col(measure).between(q1 - margin, q3 + margin))


def iterative_sigma_clip(
    df: DataFrame, by: str, measure: str, sigmas: int = SIGMAS
) -> DataFrame:
    """Remove each group's outliers until convergence and summarize the remaining values.

    The table is scanned once to count rows per group and value. A group's remaining values always
    form a range, so each iteration materializes one row per group and skips converged groups.
    """
    return materialize_result(
        df.sparkSession, lambda: _run_clipping_rounds(df, by, measure, sigmas)
    )


def _run_clipping_rounds(
    df: DataFrame, by: str, measure: str, sigmas: int
) -> DataFrame:
    values = df.select(by, _to_unscaled(df, measure).alias("value")).dropna()
    counts = materialize(values.groupBy(by, "value").count())
    statistics = [
        eval_without_codegen(
            exact_sums(col("value"), weight=col("count")), spread
        ).alias("spread"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    ]
    sigma_bounds = eval_without_codegen(
        col("spread"), lambda stats: bounds(stats, sigmas)
    )

    def compute_clip_ranges(remaining_df: DataFrame) -> DataFrame:
        ranges = (
            remaining_df.groupBy(by)
            .agg(*statistics)
            .withColumn("normal", sigma_bounds)
            .selectExpr(
                by,
                "spread",
                "greatest(lowest, normal.low, 0) AS low",
                "least(highest, normal.high) AS high",
                "low = lowest AND high = highest AS settled",
            )
        )
        return materialize(ranges)

    rounds = [compute_clip_ranges(counts)]
    while not (unconverged_df := rounds[-1].where("NOT settled")).isEmpty():
        joined_df = lookup(
            counts, unconverged_df.select(by, "low", "high"), by, "inner"
        )
        rounds.append(
            compute_clip_ranges(joined_df.where("value BETWEEN low AND high"))
        )

    scale_factor = 10 ** _get_decimal_scale(df, measure)
    final_stats = when(col("settled"), col("spread"))
    n_kept = zeroifnull(F.max(final_stats["n"]))
    return (
        union_all(rounds)
        .groupBy(by)
        .agg(
            count_if(~col("settled")).cast("int").alias("n_rounds"),
            (F.max("spread.n") - n_kept).alias("n_removed"),
            n_kept.alias("n_kept"),
            (F.max(final_stats["mean"]) / scale_factor).alias(f"{measure}_mean"),
            (F.max(final_stats["stddev"]) / scale_factor).alias(f"{measure}_stddev"),
        )
    )


def _compute_spread_stats(df: DataFrame, by: str, measures: Sequence[str]) -> DataFrame:
    """Compute each group's ``n_rows`` and a ``spreads`` array with one element per measure.

    Duplicate rows are pre-aggregated, as counting is several times cheaper than exact decimal sums.
    """
    sums = array(
        *[exact_sums(_to_unscaled(df, measure), col("count")) for measure in measures]
    )
    return (
        df.groupBy(by, *measures)
        .count()
        .groupBy(by)
        .agg(F.sum("count").alias("n_rows"), transform(sums, spread).alias("spreads"))
    )


def _get_decimal_scale(df: DataFrame, measure: str) -> int:
    data_type = df.schema[measure].dataType
    if isinstance(data_type, DecimalType):
        return data_type.scale
    if isinstance(data_type, IntegralType):
        return 0
    raise TypeError(
        f"{measure} must be an integer or a decimal, not {data_type.simpleString()}"
    )


def _to_unscaled(df: DataFrame, measure: str) -> Column:
    """Convert a measure to its unscaled integer value, e.g. 1.234 to 1234 at scale 3."""
    return (col(measure) * 10 ** _get_decimal_scale(df, measure)).cast("bigint")


def _from_unscaled(unscaled: Column, scale: int) -> Column:
    if scale == 0:
        return unscaled
    return (unscaled * lit(Decimal(1).scaleb(-scale))).cast(DecimalType(18, scale))

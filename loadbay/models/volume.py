"""Forecast daily row counts to detect incomplete or duplicated loads.

A day's volume is the recent level, extrapolated along the long-term trend, times a weekday factor.
The level and factors are medians, so they are robust to the outages and duplicates being detected.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    exp,
    expr,
    floor,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
)

from loadbay.operators.joins import lookup
from loadbay.operators.volume import daily_counts
from loadbay.sources.scratch import materialize

LEVEL_DAYS = 28
HALF_LIFE_DAYS = 365


def forecast_daily_rows(
    df: DataFrame,
    date_column: str,
    start_date: date,
    end_date: date,
    level_days: int = LEVEL_DAYS,
    half_life_days: int = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast daily ``expected_rows`` from ``start_date`` to ``end_date`` using all earlier rows.

    Args:
        level_days: Number of days before ``start_date`` whose median gives the recent level.
        half_life_days: Half-life of the exponential weights used to fit the trend on all history.
            The trend is damped until two half-lives of history are available.
    """
    history_end = lit(start_date - timedelta(days=1))
    features = {
        "t": datediff(date_column, lit(start_date)),
        "weekday": weekday(date_column),
    }
    history = daily_counts(
        df.where(col(date_column) < start_date), date_column, through=history_end
    ).withColumns(features)
    week_window = Window.partitionBy(floor(col("t") / 7))
    history = materialize(
        history.withColumn("week_mean", avg("n_rows").over(week_window))
    )
    factor = median(try_divide("n_rows", "week_mean"))
    weekday_factors = history.groupBy("weekday").agg(factor.alias("factor"))
    deseasonalized = lookup(history, weekday_factors, "weekday").withColumn(
        "n", try_divide("n_rows", "factor")
    )
    weighted = deseasonalized.withColumn(
        "w", expr(f"IF(n > 0, pow(2, t / {half_life_days}), NULL)")
    )
    covariance = "sum(w) * sum(w * t * {0}) - sum(w * t) * sum(w * {0})".format
    trend = weighted.selectExpr(
        f"zeroifnull(median(n) FILTER (WHERE t >= -{level_days})) AS level",
        f"zeroifnull(avg(t) FILTER (WHERE t >= -{level_days})) AS level_at",
        f"""IF(count(w) > 1, zeroifnull(try_divide({covariance("ln(n)")}, {covariance("t")})), 0)
            * least(1, count(w) / {2 * half_life_days}) AS growth""",
    ).first()
    horizon = df.sparkSession.tvf.explode(
        sequence(lit(start_date), lit(end_date))
    ).toDF(date_column)
    projected_level = exp((col("t") - trend.level_at) * trend.growth) * trend.level
    return lookup(horizon.withColumns(features), weekday_factors, "weekday").select(
        date_column,
        (projected_level * expr("coalesce(factor, 1)")).alias("expected_rows"),
    )

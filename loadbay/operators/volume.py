"""Gap and anomaly detection for daily row counts.

Rows are aggregated by day first, so each window partition has at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lag,
    sequence,
    weekday,
    when,
)

from loadbay.functions.logic import eval_without_codegen
from loadbay.functions.spread import bounds, exact_sums, spread
from loadbay.operators.counts import count_both_sides


def daily_counts(
    df: DataFrame, date_col: str, through: Column | None = None
) -> DataFrame:
    """Return zero-filled daily ``n_rows`` from the earliest date to the latest, or ``through``."""
    counts = df.groupBy(date_col).agg(count("*").alias("n_rows"))
    # Referencing the counts here too lets Spark reuse one scan for both sides of the join.
    start_date = F.min(when(col("n_rows") > 0, col(date_col)))
    end_date = F.max(date_col) if through is None else through
    date_range_df = counts.where(isnotnull(date_col)).agg(
        when(start_date <= end_date, sequence(start_date, end_date)).alias("days")
    )
    return (
        date_range_df.select(explode("days").alias(date_col))
        .join(counts, date_col, "left")
        .fillna(0, "n_rows")
    )


def find_missing_days(
    loaded: DataFrame, feed: DataFrame, by: str, date_col: str
) -> DataFrame:
    """Find gaps between each group's loaded dates and count the feed rows in each gap."""
    counts = count_both_sides(loaded, feed, [by, date_col]).where(isnotnull(by))
    window = Window.partitionBy(by).orderBy(date_col)
    loaded_days = counts.withColumn("fed_so_far", F.sum("n_right").over(window)).where(
        "n_left > 0"
    )
    previous_date = lag(date_col).over(window)
    prior_feed_rows = col("fed_so_far") - col("n_right")
    return loaded_days.select(
        by,
        date_add(previous_date, 1).alias("first_day"),
        date_sub(date_col, 1).alias("last_day"),
        (datediff(date_col, previous_date) - 1).alias("n_days"),
        (prior_feed_rows - lag("fed_so_far").over(window)).alias("feed_rows"),
    ).where("n_days > 0")


def detect_weekday_anomalies(
    df: DataFrame, date_col: str, weeks: int = 8, sigmas: int = 3
) -> DataFrame:
    """Classify each daily count as high, low or normal against the same weekday in prior weeks."""
    n_rows = col("n_rows")
    baseline_window = (
        Window.partitionBy(weekday(date_col)).orderBy(date_col).rowsBetween(-weeks, -1)
    )
    volume_label = (
        when(n_rows > col("normal.high"), "high")
        .when(n_rows < col("normal.low"), "low")
        .otherwise("normal")
    )
    return (
        daily_counts(df, date_col)
        .withColumn("sums", exact_sums(n_rows, window=baseline_window))
        .where(col("sums.n") == weeks)
        .withColumn("usual", eval_without_codegen(col("sums"), spread))
        .withColumn(
            "normal",
            eval_without_codegen(col("usual"), lambda stats: bounds(stats, sigmas)),
        )
        .select(
            date_col,
            n_rows,
            col("usual.mean").alias("usual_mean"),
            col("usual.stddev").alias("usual_stddev"),
            volume_label.alias("verdict"),
        )
    )

"""Sessionization of events by key and inactivity gap.

Events are pre-aggregated into tumbling windows as long as the gap, within which they always belong
to one session. Even a hot key then has at most one row per window, regardless of its event count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr


def build_partial_sessions(
    events: DataFrame,
    key: str,
    time_col: str,
    gap_minutes: int,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Compute ``started``, ``ended`` and an event count per condition for each key and window."""
    windowed_events = events.groupBy(key, F.window(time_col, f"{gap_minutes} minutes"))
    return windowed_events.agg(
        F.min(time_col).alias("started"),
        F.max(time_col).alias("ended"),
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    ).drop("window")


def merge_sessions(sessions: DataFrame, key: str, gap_minutes: int) -> DataFrame:
    """Merge partial and existing sessions that overlap or fall within the gap, summing counts."""
    count_cols = [
        name for name in sessions.columns if name not in (key, "started", "ended")
    ]
    window = Window.partitionBy(key).orderBy("started")
    max_previous_end = F.max("ended").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("started") > max_previous_end + expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    return (
        sessions.withColumn("_opens", is_new_session)
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(key, "_session")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            *[F.sum(name).alias(name) for name in count_cols],
        )
        .drop("_session")
    )

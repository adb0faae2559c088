"""Type 2 slowly changing dimensions (SCD2) and point-in-time joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    equal_null,
    get,
    isnotnull,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from loadbay.operators.changelog import ChangeLogLayout
from loadbay.operators.joins import lookup
from loadbay.operators.skew import salted_lookup
from loadbay.operators.windows import (
    OrderedGroups,
    sliced_lead,
    sliced_lag,
    running_total,
)
from loadbay.sources.scratch import materialize


def build_version_history(
    base: DataFrame, records: DataFrame, layout: ChangeLogLayout
) -> DataFrame:
    """Build one row per version of each key, with ``version_no``, ``valid_from`` and ``valid_to``.

    A ``base`` row is an initial version with a null ``valid_from``. Records are applied by time,
    then position, and no-op changes create no version. A current version has a null ``valid_to``.
    """
    image = struct(*layout.values)
    log_events = records.select(
        layout.key,
        col(layout.time).alias("valid_from"),
        layout.position,
        when(~layout.deletes, image).alias("image"),
    )
    base_events = base.select(layout.key, image.alias("image"))
    events = log_events.unionByName(base_events, allowMissingColumns=True)
    # A duplicate record has the same image as the previous one, so this filter also deduplicates.
    changes = (
        OrderedGroups.of(events, [layout.key], ["valid_from", layout.position])
        .with_columns(before=sliced_lag(struct("image")))
        .where(~equal_null("image", "before.image"))
        .with_columns(
            after=sliced_lead(struct("valid_from")),
            version_no=running_total(isnotnull("image").cast("int")),
        )
    )
    return changes.rows.where("image IS NOT NULL").selectExpr(
        layout.key,
        "CAST(version_no AS INT)",
        "image.*",
        "valid_from",
        "after.valid_from AS valid_to",
    )


def get_current_with_previous(
    history: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return each key's current version, with the prior version's values as ``previous_<name>``."""
    previous = history.select(
        key,
        (col("version_no") + 1).alias("version_no"),
        *[col(name).alias(f"previous_{name}") for name in value_cols],
    )
    current = history.where("valid_to IS NULL").drop("valid_to")
    return lookup(current, previous, [key, "version_no"])


def join_version_as_of(
    rows: DataFrame, history: DataFrame, key: str, day: str, value_cols: Sequence[str]
) -> DataFrame:
    """Join each row to the version of its key that was valid at the start of the row's day.

    This avoids fanning rows out to every version of their key. Only versions that span a midnight
    are kept, so a key has at most one per calendar day, however often it changed. They are sorted
    into one timeline array per key, attached by a single many-to-one join and binary searched.
    """
    start_date = _ceil_to_day("valid_from")
    end_date = _ceil_to_day("valid_to")
    version = struct(start_date.alias("_starts"), end_date.alias("_ends"), *value_cols)
    timelines = materialize(
        history.where(coalesce(start_date < end_date, lit(True)))
        .groupBy(key)
        .agg(
            sort_array(collect_list(version)).alias("_timeline"),
            count("*").alias("_size"),
        )
    )
    max_versions = timelines.agg(F.max("_size")).first()[0] or 0
    still_valid = coalesce(col(day) < col("_version._ends"), lit(True))
    return (
        salted_lookup(rows, timelines.drop("_size"), key)
        .transform(_with_latest_started_version, day, max_versions)
        .withColumns(
            {name: when(still_valid, col(f"_version.{name}")) for name in value_cols}
        )
        .drop("_timeline", "_version")
    )


def _with_latest_started_version(rows: DataFrame, day: str, longest: int) -> DataFrame:
    """Add the latest ``_version`` in each row's timeline that starts on or before the row's day.

    The binary search is unrolled into one projection per step. An array function would fall out of
    Spark's code generation and copy the whole timeline for every row.
    """
    n_started = col("_n_started")
    rows = rows.withColumn("_n_started", lit(0))
    for exponent in reversed(range(longest.bit_length())):
        probe_index = n_started + 2**exponent
        start_date = try_element_at("_timeline", probe_index)["_starts"]
        # A null start means either the initial version (no lower bound) or an index out of range.
        has_started = coalesce(start_date <= col(day), probe_index == 1)
        rows = rows.withColumn(
            "_n_started", when(has_started, probe_index).otherwise(n_started)
        )
    return rows.withColumn("_version", get("_timeline", n_started - 1)).drop(
        "_n_started"
    )


def _ceil_to_day(timestamp_col: str) -> Column:
    """Return the first date that starts at or after the timestamp."""
    return date_add(
        (col(timestamp_col) - lit(timedelta(microseconds=1))).cast("date"), 1
    )

"""Many-to-one joins that avoid row fan-out and tolerate key skew.

No broadcast is forced. Spark broadcasts the small side when its size is under the configured
threshold and shuffles otherwise. In a shuffle, adaptive query execution (AQE) splits the skewed
partition of a hot key, or of the null key, across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, max_by, struct


def as_list(columns: str | Sequence[str]) -> list[str]:
    """Convert one or more column names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that is not already in ``df``, ignoring case."""
    existing = {name.lower() for name in df.columns}
    while candidate.lower() in existing:
        candidate += "_"
    return candidate


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table that has at most one row per key. Null keys never match.

    AQE splits a skewed partition only if the join's shuffles are not shared, and Spark would share
    them with an adjacent aggregation or join on the same key. To prevent that, both sides are
    joined on a copy of the key that the optimizer does not recognise: ``greatest(key, key)``.
    """
    keys = as_list(on)
    join_keys = [unique_column_name(rows, f"_on_{key}") for key in keys]
    key_exprs = [
        f"greatest(`{key}`, `{key}`) AS `{alias}`"
        for key, alias in zip(keys, join_keys)
    ]
    lookup_df = table.selectExpr("*", *key_exprs).drop(*keys)
    return (
        rows.selectExpr("*", *key_exprs)
        .join(lookup_df, join_keys, how)
        .drop(*join_keys)
    )


def min_per_key(table: DataFrame, on: str | Sequence[str], value_col: str) -> DataFrame:
    """Deduplicate for ``lookup`` by taking the minimum non-null value of each key that has one."""
    non_null = table.where(isnotnull(value_col))
    return non_null.groupBy(*as_list(on)).agg(F.min(value_col).alias(value_col))


def latest_per_key(
    rows: DataFrame, on: str | Sequence[str], order_by: str | Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, using map-side aggregation."""
    keys = as_list(on)
    values = struct(*[name for name in rows.columns if name not in keys])
    latest = max_by(values, struct(*as_list(order_by))).alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*")

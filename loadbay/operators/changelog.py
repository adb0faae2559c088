"""Replay and validate change data capture (CDC) records from a transaction log.

Each record has a unique log position, but may have been read more than once. Inserts and updates
carry the row's after image; deletes carry only its key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from loadbay.operators.joins import latest_per_key
from loadbay.operators.membership import mark_present
from loadbay.operators.skew import salted_lookup
from loadbay.operators.windows import OrderedGroups, sliced_lag, with_previous_in_log
from loadbay.sources.scratch import materialize

INSERT, UPDATE, DELETE = "I", "U", "D"


@dataclass(frozen=True)
class ChangeLogLayout:
    """Column mapping for one table's change log. Records must have a non-null key."""

    key: str
    values: Sequence[str]
    position: str
    operation: str
    time: str

    @property
    def deletes(self) -> Column:
        """Predicate that is true for delete records."""
        return col(self.operation) == DELETE


def get_net_changes(
    records: DataFrame, layout: ChangeLogLayout, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the latest record per key by log position, which determines the key's final state."""
    projected = records.select(
        layout.key, *layout.values, layout.position, layout.operation, *keep
    )
    return latest_per_key(projected, layout.key, layout.position)


def get_before_images(
    records: DataFrame, base: DataFrame, layout: ChangeLogLayout
) -> DataFrame:
    """Return each update and delete once per affected row, with its before image as struct ``old``.

    A key's first record applies to all its rows in ``base``. Each later record applies to the
    previous record's after image, unless that record was a delete.
    """
    with_previous = with_previous_in_log(
        records.distinct(),
        [layout.key],
        layout.position,
        struct(layout.deletes.alias("deleted"), struct(*layout.values).alias("image")),
        "_previous",
    )
    changes = materialize(
        with_previous.where(col(layout.operation).isin(UPDATE, DELETE))
    )
    from_log = changes.where("NOT _previous.deleted").withColumn(
        "old", col("_previous.image")
    )
    base_images = base.select(layout.key, struct(*layout.values).alias("old"))
    from_base = salted_lookup(
        base_images, changes.where("_previous IS NULL"), layout.key, "inner"
    )
    return from_log.unionByName(from_base).drop("_previous")


def find_conflicts(
    records: DataFrame, base: DataFrame, layout: ChangeLogLayout
) -> DataFrame:
    """Find inserts of existing keys, and updates and deletes of missing keys.

    ``previous_position`` is the position of the key's previous record, or null if there is none
    and existence was checked against ``base``.
    """
    with_previous = with_previous_in_log(
        records.select(layout.key, layout.position, layout.operation).distinct(),
        [layout.key],
        layout.position,
        struct(layout.deletes.alias("deleted"), col(layout.position).alias("position")),
        "_previous",
    )
    key_exists = expr("coalesce(NOT _previous.deleted, _in_base)")
    operation = col(layout.operation)
    return (
        mark_present(with_previous, layout.key, _in_base=base)
        .where(
            when(key_exists, operation == INSERT).otherwise(
                operation.isin(UPDATE, DELETE)
            )
        )
        .selectExpr(
            layout.position,
            layout.key,
            layout.operation,
            "_previous.position AS previous_position",
        )
    )


def find_position_gaps(
    records: DataFrame, position_col: str, time_col: str
) -> DataFrame:
    """Find each range of missing log positions, with the timestamps of the adjacent records."""
    positions = records.selectExpr(
        f"`{position_col}` AS position", f"`{time_col}` AS time"
    ).distinct()
    ordered = OrderedGroups.of(positions, [], ["position"])
    with_previous = ordered.with_columns(
        below=sliced_lag(struct("position", "time"))
    ).rows
    return with_previous.where("below.position + 1 < position").selectExpr(
        "below.position + 1 AS first_missing",
        "position - 1 AS last_missing",
        "position - below.position - 1 AS n_missing",
        "below.time AS time_before",
        "time AS time_after",
    )

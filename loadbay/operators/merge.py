"""Updates and upserts that return the next version of a table.

An upsert has two steps. ``classify_changes`` detects what the source changes, and ``apply_upsert``
applies only those changes, so unchanged rows need not be shuffled a second time.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from loadbay.functions.logic import any_of, prevent_inlining
from loadbay.functions.text import as_text, fold, concat_matching_names
from loadbay.operators.membership import filter_new_rows

ACTION = "_action"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"
STALE = "stale"


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns on matching rows, preserving types. All assignments read the old values."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: when(condition, value.cast(dtypes[name])).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def when_different(tracked_types: Mapping[str, str], null_safe: bool = False) -> Column:
    """Build a rule for ``classify_changes`` that updates a row if any tracked column differs.

    ``tracked_types`` maps column names to data types. Strings are normalized with ``fold`` before
    comparison. A change to or from null counts only with ``null_safe``.
    """
    changed = any_of(
        _differs(name, dtype, null_safe) for name, dtype in tracked_types.items()
    )
    return when(changed, UPDATED)


def when_newer(modified_col: str) -> Column:
    """Build a rule for ``classify_changes``: newer source rows update, older ones are stale."""
    old = col(f"old.{modified_col}")
    new = col(f"new.{modified_col}")
    return when(new > old, UPDATED).when(new < old, STALE)


def classify_changes(
    target: DataFrame, source: DataFrame, key: str, update_rule: Column
) -> DataFrame:
    """Return each source key with its ``_action`` and its rows as structs ``old`` and ``new``.

    Keys must be unique and non-null on both sides.
    """
    action = coalesce(when(isnull("old"), INSERTED), update_rule, lit(UNCHANGED))
    return _join_old_and_new(target, source, key, "right").withColumn(
        ACTION, prevent_inlining(action)
    )


def apply_upsert(
    target: DataFrame, classified: DataFrame, key: str, tracked_cols: Collection[str]
) -> DataFrame:
    """Return the upserted target, with each row's ``_action``. No rows are deleted.

    New keys are inserted with all their columns. Updated rows take only the tracked columns from
    the source. ``classified`` is read twice, so materialize it first.
    """

    def build_merge_expr(name: str) -> str:
        use_source = f"{ACTION} != '{STALE}'" if name in tracked_cols else "old IS NULL"
        return f"IF({use_source}, new.`{name}`, old.`{name}`) AS `{name}`"

    changes = classified.where(col(ACTION) != UNCHANGED)
    unchanged = filter_new_rows(target, changes, key).withColumn(ACTION, lit(UNCHANGED))
    return unchanged.unionByName(
        changes.selectExpr(*map(build_merge_expr, target.columns), ACTION)
    )


def get_changed_values(
    old: DataFrame, new: DataFrame, key: str, tracked_types: Mapping[str, str]
) -> DataFrame:
    """Return one row per key and changed tracked column, with the old and new values as strings.

    ``noticed`` is false for a change to or from null, which alone does not trigger an update.
    """
    changes = [
        when(
            _differs(name, dtype, null_safe=True),
            struct(
                lit(name).alias("column_name"),
                as_text(col(f"old.{name}")).alias("old_value"),
                as_text(col(f"new.{name}")).alias("new_value"),
            ),
        )
        for name, dtype in tracked_types.items()
    ]
    return (
        _join_old_and_new(old, new, key, "inner")
        .select(key, inline(array(*changes)))
        .where("column_name IS NOT NULL")
        .withColumn("noticed", isnotnull("old_value") & isnotnull("new_value"))
    )


def diff_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return every key inserted, deleted or updated between two snapshots with unique keys.

    Values are compared directly with exact, null-safe equality, so no change is lost to a hash
    collision.
    """
    differing_names = concat_matching_names(
        {
            name: ~equal_null(f"old.{name}", f"new.{name}")
            for name in old.columns
            if name != key
        }
    )
    change_type = (
        when(isnull("old"), INSERTED).when(isnull("new"), DELETED).otherwise(UPDATED)
    )
    changed_columns = prevent_inlining(when(change_type == UPDATED, differing_names))
    return (
        _join_old_and_new(old, new, key, "full")
        .select(
            key,
            change_type.alias("change_type"),
            changed_columns.alias("changed_columns"),
        )
        .where("NOT changed_columns <=> ''")
    )


def _join_old_and_new(old: DataFrame, new: DataFrame, key: str, how: str) -> DataFrame:
    """Join both versions of each key as structs, null on the side where the key is missing."""
    return old.selectExpr(key, "struct(*) AS old").join(
        new.selectExpr(key, "struct(*) AS new"), key, how
    )


def _differs(name: str, dtype: str, null_safe: bool) -> Column:
    old = col(f"old.{name}")
    new = col(f"new.{name}")
    differs = ~equal_null(old, new) if null_safe else old != new
    if dtype != "string":
        return differs
    # Most strings are unchanged, so compare the raw values first to skip normalization.
    return differs & ~equal_null(fold(old), fold(new))

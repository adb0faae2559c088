"""Change data capture (CDC) using date watermarks and snapshot comparison."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count_if, expr, isnotnull, lit, when

from loadbay.functions.bitmaps import (
    bitmap_bit_mask,
    bitmap_union_agg,
    bitmap_difference,
    bitmap_word_index,
)
from loadbay.operators.counts import count_both_sides
from loadbay.operators.membership import mark_present
from loadbay.operators.merge import DELETED, INSERTED, UPDATED


def get_watermark(target: DataFrame, column: str) -> date | None:
    """Return the latest date in the target table, or None if it is empty."""
    return target.agg(F.max(column)).first()[0]


def extract_after(source: DataFrame, column: str, watermark: date | None) -> DataFrame:
    """Return rows strictly after the watermark, or all if None. Late-arriving rows are missed."""
    return source if watermark is None else source.where(col(column) > watermark)


def extract_between(
    source: DataFrame, column: str, start_date: date | None, end_date: date
) -> DataFrame:
    """Return rows in an inclusive date range, with no lower bound if ``start_date`` is None."""
    filtered = source.where(col(column) <= end_date)
    return filtered if start_date is None else filtered.where(col(column) >= start_date)


def find_unmatched_versions(
    old: DataFrame, new: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return distinct rows found in only one snapshot, with ``n_left`` and ``n_right`` counts.

    Rows with a null key are ignored.
    """
    has_key = isnotnull(key)
    versions = count_both_sides(
        old.where(has_key), new.where(has_key), [key, *value_columns]
    )
    return versions.where("n_left = 0 OR n_right = 0")


def diff_versions(
    old: DataFrame, new: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return keys whose distinct versions differ between snapshots that may have duplicate keys.

    The snapshots are shuffled once and filtered to the versions that differ. Key bitmaps then
    distinguish inserts and deletes from updates.
    """
    changed_keys = (
        find_unmatched_versions(old, new, key, value_columns)
        .groupBy(key)
        .agg(
            count_if(col("n_right") == 0).alias("versions_gone"),
            count_if(col("n_left") == 0).alias("versions_new"),
        )
    )
    change_type = (
        when(~col("in_old"), INSERTED).when(~col("in_new"), DELETED).otherwise(UPDATED)
    )
    return mark_present(changed_keys, key, in_old=old, in_new=new).select(
        key, change_type.alias("change_type"), "versions_gone", "versions_new"
    )


def reconcile(
    feed: DataFrame, warehouse: DataFrame, group_column: str, key: str
) -> DataFrame:
    """Compare both tables' row counts and count their unmatched IDs per ``group_column`` value.

    The integer IDs are compared as bitmaps, so each shuffled row holds up to 64 of them.
    """

    def encode_side(df: DataFrame, is_feed: bool) -> DataFrame:
        word_index = bitmap_word_index(key).alias("word")
        bit_mask = bitmap_bit_mask(key).alias("bit")
        return df.select(
            group_column, word_index, bit_mask, lit(is_feed).alias("in_feed")
        )

    in_feed = col("in_feed")
    feed_bitmap = col("fed")
    warehouse_bitmap = col("held")
    return (
        encode_side(feed, True)
        .unionByName(encode_side(warehouse, False))
        .groupBy(group_column, "word")
        .agg(
            count_if(in_feed).alias("feed_rows"),
            count_if(~in_feed).alias("warehouse_rows"),
            bitmap_union_agg(when(in_feed, col("bit"))).alias("fed"),
            bitmap_union_agg(when(~in_feed, col("bit"))).alias("held"),
        )
        .groupBy(group_column)
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            F.sum("warehouse_rows").alias("warehouse_rows"),
            F.sum(bit_count(bitmap_difference(feed_bitmap, warehouse_bitmap))).alias(
                "ids_only_in_feed"
            ),
            F.sum(bit_count(bitmap_difference(warehouse_bitmap, feed_bitmap))).alias(
                "ids_only_in_warehouse"
            ),
        )
        .withColumn(
            "agrees",
            expr(
                "feed_rows = warehouse_rows AND ids_only_in_feed + ids_only_in_warehouse = 0"
            ),
        )
    )

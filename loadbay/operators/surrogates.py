"""Consecutive surrogate keys for integer IDs, without shuffling or sorting individual IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    getbit,
    lit,
    sequence,
    zeroifnull,
)

from loadbay.functions.bitmaps import (
    IDS_PER_WORD,
    bitmap_bit_mask,
    bitmap_union_agg,
    bitmap_difference,
    bitmap_word_index,
)
from loadbay.operators.windows import OrderedGroups, running_total
from loadbay.session import shuffle_partitions


def assign_surrogate_keys(
    df: DataFrame,
    existing_df: DataFrame,
    key: str,
    arrival_col: str,
    output_col: str,
    start: int,
) -> DataFrame:
    """Return each new distinct non-null ID with its surrogate key and earliest arrival.

    Keys begin at ``start``, ordered by arrival and then by ID. IDs are sorted and counted as
    bitmaps, which are only unpacked in the final step.
    """
    new_bitmaps = _build_first_arrival_bitmaps(df, existing_df, key, arrival_col)
    n_ids = bit_count("ids")
    running_counts = OrderedGroups.of(
        new_bitmaps, [], [arrival_col, "word"]
    ).with_columns(n=running_total(n_ids))
    # ``n`` includes the whole current bitmap, so subtract the IDs at or after this position.
    surrogate_key = (
        col("n") - expr("bit_count(shiftrightunsigned(ids, position))") + start
    )
    positions = sequence(lit(0), lit(IDS_PER_WORD - 1))
    # Repartition explicitly, or Spark would size tasks by the bitmaps rather than the exploded IDs.
    return (
        running_counts.rows.repartition(shuffle_partitions(df.sparkSession), "word")
        .withColumn("position", explode(positions))
        .where(getbit("ids", col("position")) == 1)
        .withColumns(
            {
                key: col("word") * IDS_PER_WORD + col("position"),
                output_col: surrogate_key,
            }
        )
        .select(key, output_col, arrival_col)
    )


def _build_first_arrival_bitmaps(
    df: DataFrame, existing_df: DataFrame, key: str, arrival_col: str
) -> DataFrame:
    """Build an ``ids`` bitmap of previously unseen IDs per arrival and ``word``."""
    bitmap_exprs = [
        bitmap_word_index(key).cast("bigint").alias("word"),
        bitmap_bit_mask(key).alias("ids"),
    ]
    combined_df = df.select(
        *bitmap_exprs, lit(True).alias("sent"), arrival_col
    ).unionByName(
        existing_df.select(*bitmap_exprs, lit(False).alias("sent")),
        allowMissingColumns=True,
    )
    preceding_window = (
        Window.partitionBy("word")
        .orderBy("sent", arrival_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        combined_df.groupBy("word", "sent", arrival_col)
        .agg(bitmap_union_agg("ids").alias("ids"))
        .withColumn(
            "ids",
            bitmap_difference(
                col("ids"), zeroifnull(bit_or("ids").over(preceding_window))
            ),
        )
        .where("sent AND ids != 0")
        .drop("sent")
    )

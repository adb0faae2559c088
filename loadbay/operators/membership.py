"""Key membership checks (semi-joins and anti-joins) for incremental loads.

Duplicate keys in the other table cause no fan-out, and a key containing a null never matches.
Integer keys are packed into bitmaps first, so the side that is shuffled or broadcast is up to 64
times smaller than a list of the keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, broadcast, col, isnull, lit, zeroifnull
from pyspark.sql.types import IntegralType

from loadbay.functions.bitmaps import (
    IDS_PER_WORD,
    bitmap_bit_mask,
    bitmap_union_agg,
    bitmap_difference,
    bitmap_word_index,
)
from loadbay.functions.numbers import total
from loadbay.operators.counts import union_all
from loadbay.operators.joins import as_list, lookup
from loadbay.operators.skew import salted_lookup
from loadbay.sources.scratch import materialize

# Maximum number of materialized bitmaps to broadcast: about 100 MB in memory, up to 128M ids.
BROADCAST_SETTING = "spark.loadbay.maxBroadcastBitmaps"
DEFAULT_BROADCAST_BITMAPS = 2_000_000

Join = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def mark_present(
    rows: DataFrame, on: str | Sequence[str], **tables: DataFrame
) -> DataFrame:
    """Add a non-null boolean column per named table, true if that table contains the row's key."""
    key = _BitmapKey(rows, on)
    return key.mark(rows, key.bitmaps(tables))


def mark_in_dimension(
    facts: DataFrame, on: str | Sequence[str], **dimensions: DataFrame
) -> DataFrame:
    """Like ``mark_present``, for a growing dimension that is far smaller than the fact table.

    Spark cannot estimate how small the bitmaps will be and would start by shuffling the facts, so
    the bitmaps are materialized and counted first.
    """
    key = _BitmapKey(facts, on)
    return key.mark_by_size(facts, key.bitmaps(dimensions))


def filter_new_rows(
    source: DataFrame, target: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return source rows whose key is null or not in the target. Source duplicates are kept."""
    return mark_present(source, on, _loaded=target).where("NOT _loaded").drop("_loaded")


def loaded_rows(
    source: DataFrame, target: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return source rows whose key is in the target: the complement of ``filter_new_rows``."""
    key = _BitmapKey(source, on)
    marked = key.mark(
        source, key.bitmaps({"_loaded": target}), partial(lookup, how="inner")
    )
    return marked.where("_loaded").drop("_loaded")


def split_snapshot(
    snapshot: DataFrame, target: DataFrame, on: str, **tables: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a full snapshot, most of which is already in the target, into new and loaded rows.

    The split matches ``filter_new_rows`` and ``loaded_rows``. The keys alone are compared first,
    and only those missing from the target are materialized and joined back. That side scales with
    the daily increment rather than the history, so while it can be broadcast the snapshot is
    filtered without a shuffle. Above the broadcast limit, hot keys are salted.

    The same join adds ``mark_present`` flags for the named tables to the new rows. The snapshot is
    read twice, so it must be deterministic, as stored files are.
    """
    key = _BitmapKey(snapshot, on)
    bitmaps = key.bitmaps({"_sent": snapshot, "_held": target, **tables})
    new_key_bitmaps = (
        bitmaps.withColumn("_new", bitmap_difference(col("_sent"), col("_held")))
        .where("_new != 0")
        .drop("_sent", "_held")
    )
    marked = key.mark_by_size(snapshot, new_key_bitmaps)
    is_new = col("_new") | isnull(on)
    return marked.where(is_new).drop("_new"), marked.where(~is_new).drop(
        "_new", *tables
    )


def count_keys(rows: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return one row with ``n_keys``, the exact count of distinct keys that contain no nulls."""
    bitmaps = _BitmapKey(rows, on).bitmaps({"keys": rows.dropna(subset=as_list(on))})
    return bitmaps.agg(total(bit_count("keys")).alias("n_keys"))


class KeySet:
    """The integer keys of a batch or change set, used to filter much larger tables.

    The keys are materialized and counted once. If they can be broadcast, no table is shuffled, and
    Parquet skips the files outside their range. Otherwise, hot keys are salted.
    """

    def __init__(self, rows: DataFrame, on: str):
        self._key, self._on = _BitmapKey(rows, on), on
        self._bitmaps = materialize(self._key.bitmaps({"_in_set": rows}))
        n_bitmaps, min_word, max_word = self._bitmaps.selectExpr(
            "count(*)", "min(_word)", "max(_word)"
        ).first()
        self._is_small = n_bitmaps <= _get_broadcast_limit(rows)
        self._range = (min_word or 0) * IDS_PER_WORD, (
            (max_word or 0) + 1
        ) * IDS_PER_WORD - 1

    def select(self, table: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi-join)."""
        in_range = table.where(col(self._on).between(*self._range))
        return self._marked(in_range).where("_in_set").select(*table.columns)

    def reject(self, table: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set (anti-join)."""
        return self._marked(table).where("NOT _in_set").select(*table.columns)

    def narrow(self, table: DataFrame) -> DataFrame:
        """Pre-filter a join input with ``select`` if it needs no shuffle, else return it as is."""
        return self.select(table) if self._is_small else table

    def _marked(self, table: DataFrame) -> DataFrame:
        if self._is_small:
            return self._key.mark(table, broadcast(self._bitmaps))
        return self._key.mark(table, self._bitmaps, salted_lookup)


class _BitmapKey:
    """A key encoded as the columns that identify a bitmap, plus a bit mask within that bitmap.

    If the last key column is not an integer, each key gets its own bitmap.
    """

    def __init__(self, rows: DataFrame, on: str | Sequence[str]):
        *leading_cols, last_col = as_list(on)
        is_integer = isinstance(rows.schema[last_col].dataType, IntegralType)
        self._leading = leading_cols
        self._has_fixed_width = is_integer and not leading_cols
        self._word: Column = (
            bitmap_word_index(last_col) if is_integer else col(last_col)
        )
        self._bit: Column = bitmap_bit_mask(last_col) if is_integer else lit(1)

    def bitmaps(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Aggregate the keys of all tables in a single shuffle, one bitmap column per table."""
        bits = [
            df.select(*self._leading, self._word.alias("_word"), self._bit.alias(name))
            for name, df in tables.items()
        ]
        by_word = union_all(bits, fill_missing=True).groupBy(*self._leading, "_word")
        return by_word.agg(*[bitmap_union_agg(name).alias(name) for name in tables])

    def mark(
        self, rows: DataFrame, bitmaps: DataFrame, join: Join = lookup
    ) -> DataFrame:
        """Add a boolean flag per bitmap column, true if the row's bit is set."""
        join_keys = [*self._leading, "_word"]
        flags = {
            name: zeroifnull(self._bit.bitwiseAND(col(name))) != 0
            for name in bitmaps.columns
            if name not in join_keys
        }
        joined = join(rows.withColumn("_word", self._word), bitmaps, join_keys)
        return joined.withColumns(flags).drop("_word")

    def mark_by_size(self, rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
        """Run ``mark`` on materialized bitmaps: broadcast if known to be small, else salted."""
        materialized = materialize(bitmaps)
        if self._has_fixed_width and materialized.count() <= _get_broadcast_limit(rows):
            return self.mark(rows, broadcast(materialized))
        return self.mark(rows, materialized, salted_lookup)


def _get_broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BITMAPS))
    )

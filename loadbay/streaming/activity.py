"""Incremental aggregates of sales and user activity that stay exact with late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, expr

from loadbay.functions.bitmaps import (
    bitmap_bit_mask,
    bitmap_union_agg,
    bitmap_difference,
    bitmap_word_index,
)
from loadbay.operators.changelog import DELETE, INSERT, UPDATE
from loadbay.operators.membership import KeySet, filter_new_rows
from loadbay.operators.sessions import build_partial_sessions, merge_sessions
from loadbay.operators.skew import sized_lookup
from loadbay.plans.daily import DELIVERY_DATE
from loadbay.sources.warehouse import Transaction
from loadbay.streaming.inbox import StreamJob

DAILY_SALES_TABLE = "ventas_por_dia"
COUNTED_SALES_TABLE = "ventas_contadas"
SESSIONS_TABLE = "sesiones"
COUNTED_RECORDS_TABLE = "bitacora_contada"

SESSION_GAP_MINUTES = 30

_OPERATIONS = {"n_inserts": INSERT, "n_updates": UPDATE, "n_deletes": DELETE}
_COUNTED_COLUMNS = {"fecha": "date", "word": "bigint", "ids": "bigint"}
_DAY_COLUMNS = {
    "fecha": "date",
    "n_rows": "bigint",
    "n_sales": "bigint",
    "last_delivery": "date",
}
_SESSION_COLUMNS = {
    "usuario": "string",
    "started": "timestamp_ntz",
    "ended": "timestamp_ntz",
    **dict.fromkeys(_OPERATIONS, "bigint"),
}


class DailyCountsJob(StreamJob):
    """Maintain daily row counts and distinct sale counts; a redelivered sale counts once.

    IDs already counted are stored as bitmaps, and each micro-batch appends only new IDs.
    A batch is compared only with the stored bitmap words that cover its own IDs.
    """

    name = "daily-counts"

    def source(self) -> DataFrame:
        word_index = bitmap_word_index("idventa").alias("word")
        bit_mask = bitmap_bit_mask("idventa").alias("bit")
        return self.read_inbox("venta_novedades").select(
            "fecha", word_index, bit_mask, DELIVERY_DATE
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.once(self.label(batch_id), self._count, batch_df)

    def result(self) -> DataFrame:
        """Return the row count, distinct sale count and latest delivery date for each day."""
        return self.warehouse.read(DAILY_SALES_TABLE, _DAY_COLUMNS)

    def _count(self, transaction: Transaction, batch_df: DataFrame) -> None:
        counted_df = KeySet(batch_df, "word").narrow(
            self.warehouse.read(COUNTED_SALES_TABLE, _COUNTED_COLUMNS)
        )
        new_ids_df = (
            batch_df.unionByName(counted_df, allowMissingColumns=True)
            .groupBy("fecha", "word")
            .agg(
                bitmap_difference(
                    bitmap_union_agg("bit"), bitmap_union_agg("ids")
                ).alias("ids"),
                count(DELIVERY_DATE).alias("_rows"),
                F.max(DELIVERY_DATE).alias("_delivery"),
            )
            .where("_rows > 0")
        )
        staged_df = transaction.append(COUNTED_SALES_TABLE, new_ids_df)
        increments_df = staged_df.select(
            "fecha", "_rows", bit_count("ids"), "_delivery"
        )
        grouped_by_day = self.result().union(increments_df).groupBy("fecha")
        totals_df = grouped_by_day.agg(
            F.sum("n_rows"), F.sum("n_sales"), F.max("last_delivery")
        )
        transaction.replace(DAILY_SALES_TABLE, totals_df.toDF(*_DAY_COLUMNS))


class SessionsJob(StreamJob):
    """Incrementally sessionize the change log by user; a late record can merge two sessions.

    Only sessions within the session gap of the time range of a user's new records are merged again,
    and only their files are rewritten.
    """

    name = "sessions"

    def source(self) -> DataFrame:
        records_df = self.read_inbox("bitacora").where("usuario IS NOT NULL")
        return records_df.select("secuencia", "usuario", "fecha_hora", "operacion")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.once(self.label(batch_id), self._fold, batch_df)

    def result(self) -> DataFrame:
        """Return all sessions, including those that are still open."""
        return self.warehouse.read(SESSIONS_TABLE, _SESSION_COLUMNS)

    def _fold(self, transaction: Transaction, batch_df: DataFrame) -> None:
        counted_df = self.warehouse.read(COUNTED_RECORDS_TABLE, dict(batch_df.dtypes))
        seen_df = KeySet(batch_df, "secuencia").narrow(counted_df)
        new_df = transaction.append(
            COUNTED_RECORDS_TABLE,
            filter_new_rows(batch_df.distinct(), seen_df, "secuencia"),
        )
        count_conditions = {
            name: col("operacion") == code for name, code in _OPERATIONS.items()
        }
        partials_df = build_partial_sessions(
            new_df, "usuario", "fecha_hora", SESSION_GAP_MINUTES, count_conditions
        )
        if not self.warehouse.has(SESSIONS_TABLE):
            transaction.append(
                SESSIONS_TABLE,
                merge_sessions(partials_df, "usuario", SESSION_GAP_MINUTES),
            )
            return
        affected_files = self.warehouse.files_holding(
            SESSIONS_TABLE,
            lambda sessions_df: _flag_affected_sessions(sessions_df, new_df).where(
                "in_reach"
            ),
        )
        flagged_df = _flag_affected_sessions(affected_files.rows, new_df)
        candidates_df = (
            flagged_df.where("in_reach").drop("in_reach").unionByName(partials_df)
        )
        merged_df = merge_sessions(candidates_df, "usuario", SESSION_GAP_MINUTES)
        unchanged_df = flagged_df.where("NOT in_reach").drop("in_reach")
        transaction.append(
            SESSIONS_TABLE,
            unchanged_df.unionByName(merged_df),
            instead_of=affected_files.paths,
        )


def _flag_affected_sessions(sessions_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Flag sessions that overlap the time range of their user's records, padded by the session gap."""
    gap = expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")
    time_ranges_df = records_df.groupBy("usuario").agg(
        (F.min("fecha_hora") - gap).alias("since"),
        (F.max("fecha_hora") + gap).alias("until"),
    )
    is_affected = expr("(ended >= since AND started <= until) IS TRUE").alias(
        "in_reach"
    )
    return sized_lookup(sessions_df, time_ranges_df, "usuario").select(
        *sessions_df.columns, is_affected
    )

"""Change data capture (CDC) using date watermarks, snapshot diffs and the transaction log."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators import capture, changelog, history
from loadbay.plans import changes, corrections
from loadbay.plans.fact_writes import AUDITED_ON_UPDATE, FACTS, AUDIT_STAMP_COLUMNS
from loadbay.plans.summaries import MONTHLY_SUMMARY, build_monthly_summary
from loadbay.queries.trial import (
    CUTOFF,
    MAX_MISSING_SHARE,
    STAMP,
    create_sandbox_warehouse,
)
from loadbay.sources.tables import read_table, read_tables


def extract_after_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows dated after the watermark, the latest sale date in the warehouse.

    This is the cheapest way to find new rows, but it misses all late-arriving ones.
    """
    feed, sales = read_tables(spark, data_dir, "venta_novedades", "venta")
    return capture.extract_after(feed, "fecha", capture.get_watermark(sales, "fecha"))


def extract_date_range(
    spark: SparkSession, data_dir: str, end_date: date = date(2020, 12, 31)
) -> DataFrame:
    """Return feed rows dated from the watermark through ``end_date``, inclusive.

    The watermark date is reread to pick up its later sales, so load the range by overwriting it.
    """
    feed, sales = read_tables(spark, data_dir, "venta_novedades", "venta")
    return capture.extract_between(
        feed, "fecha", capture.get_watermark(sales, "fecha"), end_date
    )


def watermark_missed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving sales that a watermark extraction would miss, with their lag in days."""
    return corrections.find_late_sales(
        *read_tables(spark, data_dir, "venta_novedades", "venta")
    )


def extraction_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving sales that each lookback window would capture.

    Each row also reports the number of feed rows reread, to help choose a window size.
    """
    return corrections.compute_lookback_tradeoff(
        *read_tables(spark, data_dir, "venta_novedades", "venta")
    )


def snapshot_diff_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales inserted, updated or deleted at the source.

    An append-only load detects only the inserts. The feed is cleaned with the same rules as a load
    to avoid false positives.
    """
    return corrections.diff_sales(*_read_snapshot_sales_and_products(spark, data_dir))


def days_to_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates with missing or stale sales, and whether each needs an append or a reload.

    Unparseable rows, duplicates and prices imputed by a load do not trigger a reload.
    """
    return corrections.find_days_to_reload(
        *read_tables(spark, data_dir, "venta_novedades", "venta")
    )


def apply_sales_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update or delete facts to match the full snapshot and return their before images."""
    warehouse = create_sandbox_warehouse(spark, data_dir, fact_venta="venta")
    snapshot = read_table(spark, data_dir, "venta_novedades")
    audit_entries = corrections.apply_corrections(
        warehouse, snapshot, STAMP, MAX_MISSING_SHARE
    )
    return audit_entries.select(
        "idventa", *AUDITED_ON_UPDATE, "operacion", *AUDIT_STAMP_COLUMNS
    )


def reconcile_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts between the feed and the warehouse.

    Ids are also compared, because a missing sale and a duplicate would cancel out in the counts.
    """
    feed, sales = read_tables(spark, data_dir, "venta_novedades", "venta")
    return capture.reconcile(feed, sales, "fecha", "idventa")


def apply_change_log(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Apply the inserts, updates and deletes logged before ``cutoff`` and return the fact table.

    Only the highest log position per sale is applied, so duplicate or out-of-order records are safe.
    """
    warehouse = create_sandbox_warehouse(spark, data_dir, fact_venta="venta")
    changes.apply_log(warehouse, read_table(spark, data_dir, "bitacora"), cutoff)
    return warehouse.read(FACTS)


def maintain_monthly_summary(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Incrementally merge logged changes into the monthly sales summary and return it.

    The summary is updated in the same transaction as the facts, so the two stay consistent.
    """
    warehouse = create_sandbox_warehouse(spark, data_dir, fact_venta="venta")
    with warehouse.transaction() as transaction:
        build_monthly_summary(transaction, warehouse.read(FACTS))
    changes.apply_log(warehouse, read_table(spark, data_dir, "bitacora"), cutoff)
    return warehouse.read(MONTHLY_SUMMARY)


def change_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing log positions, with the timestamps before and after each gap.

    Gaps occur when the log is truncated before it is read, and can only be backfilled from a snapshot.
    """
    return changelog.find_position_gaps(
        read_table(spark, data_dir, "bitacora"), "secuencia", "fecha_hora"
    )


def change_log_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged inserts of existing rows and logged updates or deletes of nonexistent rows.

    A large number of conflicts means the log does not start from the warehouse's current state.
    """
    return changes.find_log_conflicts(
        *read_tables(spark, data_dir, "bitacora", "venta", "cliente")
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer version with its validity period (SCD Type 2).

    The master row is the first version. Each logged change closes one version and opens the next.
    """
    customers, change_log = read_tables(spark, data_dir, "cliente", "bitacora")
    return changes.store_customer_history(
        create_sandbox_warehouse(spark, data_dir), customers, change_log
    )


def customer_previous_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current customers with their previous values and last change time (SCD Type 3).

    The result has one row per customer, for reports that do not need the full history.
    """
    versions = customer_history(spark, data_dir)
    return history.get_current_with_previous(
        versions, "idcliente", changes.CUSTOMER_LOG.values
    )


def sales_as_of_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feed sale to the customer version valid on the sale date (point-in-time join).

    This attributes late-arriving sales to the customer's locality at the time of the sale.
    """
    feed, customers, change_log = read_tables(
        spark, data_dir, "venta_novedades", "cliente", "bitacora"
    )
    return history.join_version_as_of(
        feed.select("idventa", "fecha", "idcliente"),
        changes.build_customer_history(customers, change_log),
        "idcliente",
        "fecha",
        ["version_no", "idlocalidad", "marca_baja"],
    )


def _read_snapshot_sales_and_products(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "venta_novedades", "venta", "producto")

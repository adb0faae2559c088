"""Repair stored sales: release quarantined orphans, deduplicate and restore outlier flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from loadbay.concurrency import run_concurrently
from loadbay.operators.audit import Stamp
from loadbay.operators.membership import KeySet, mark_in_dimension, mark_present
from loadbay.operators.merge import update_where
from loadbay.operators.skew import salted_lookup
from loadbay.plans.customers import MASTER
from loadbay.plans.fact_writes import with_audit_columns
from loadbay.plans.sales import (
    EXCEPTIONS,
    ORPHAN_COLUMNS,
    ORPHANS,
    OUTLIER,
    SALES_TABLE,
    get_logged_outliers,
)
from loadbay.schemas import SALES, SALES_EXCEPTIONS, SALES_FEED
from loadbay.sources.partitions import cluster_by_day
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Warehouse

DUPLICATE_SALES = "venta_duplicada"


def release_quarantined_orphans(warehouse: Warehouse) -> DataFrame:
    """Append and return quarantined sales whose late-arriving customer has now been loaded.

    The result is the same as if the customers had been loaded first. Rows with a null id may be
    distinct sales, so all are released. If several loads quarantined a sale, only the earliest
    batch's rows are released, including duplicates; later copies are discarded, just as a load
    would skip them. Sales since loaded by another batch are also discarded.
    """
    with warehouse.transaction() as transaction:
        orphans = warehouse.read(ORPHANS, ORPHAN_COLUMNS)
        loaded_sales = KeySet(orphans, "idventa").narrow(
            warehouse.read(SALES_TABLE, SALES)
        )
        pending = materialize(
            mark_in_dimension(orphans, "idcliente", known=warehouse.read(MASTER))
            .transform(mark_in_dimension, "idventa", loaded=loaded_sales)
            .where("cargada_en_parte OR NOT loaded")
        )
        earliest_batches = (
            pending.where("known")
            .groupBy("idventa")
            .agg(F.min("lote").alias("released"))
        )
        candidates = (
            salted_lookup(pending, earliest_batches, "idventa")
            .where("released IS NULL OR released = lote")
            .withColumn(
                "cargada_en_parte", col("cargada_en_parte") | isnotnull("released")
            )
        )
        released = cluster_by_day(candidates.where("known").select(*SALES))
        remaining_orphans = candidates.where("NOT known").select(*ORPHAN_COLUMNS)
        appended, _ = run_concurrently(
            warehouse.spark,
            lambda: transaction.append(SALES_TABLE, released),
            lambda: transaction.replace(ORPHANS, remaining_orphans),
        )
    return appended


def deduplicate_sales(warehouse: Warehouse, stamp: Stamp) -> DataFrame:
    """Deduplicate sales with identical feed columns; log and return the removed duplicates.

    Rows with a null id may be distinct sales, and conflicting rows need review, so both are kept.
    """
    with warehouse.transaction() as transaction:
        id_counts = warehouse.read(SALES_TABLE).groupBy("idventa").count()
        duplicate_keys = KeySet(id_counts.where("count > 1"), "idventa")
        affected_files = warehouse.files_holding(SALES_TABLE, duplicate_keys.select)
        deduplicated = materialize(
            _collapse_duplicates(duplicate_keys.select(affected_files.rows))
        )
        output = duplicate_keys.reject(affected_files.rows).unionByName(
            deduplicated.drop("n_extra")
        )
        entries = with_audit_columns(
            deduplicated.where("n_extra > 0").select(*SALES, "n_extra"), stamp
        )
        _, logged_duplicates = run_concurrently(
            warehouse.spark,
            lambda: transaction.append(
                SALES_TABLE, output, instead_of=affected_files.paths
            ),
            lambda: transaction.append(DUPLICATE_SALES, entries),
        )
    return logged_duplicates


def restore_outlier_flags(warehouse: Warehouse) -> DataFrame:
    """Flag and return stored sales that are logged as outliers but are missing the flag."""

    def mark_missing_flags(sales: DataFrame) -> DataFrame:
        logged_outliers = get_logged_outliers(
            warehouse.read(EXCEPTIONS, SALES_EXCEPTIONS)
        )
        is_flag_missing = col("logged") & (col("outlier") != OUTLIER)
        marked = mark_present(sales, "idventa", logged=logged_outliers)
        return marked.withColumn("_lost", is_flag_missing).drop("logged")

    with warehouse.transaction() as transaction:
        affected_files = warehouse.files_holding(
            SALES_TABLE, lambda sales: mark_missing_flags(sales).where("_lost")
        )
        flagged = update_where(
            mark_missing_flags(affected_files.rows),
            col("_lost"),
            {"outlier": lit(OUTLIER)},
        )
        written = transaction.append(
            SALES_TABLE, flagged, instead_of=affected_files.paths
        )
    return written.where("_lost").select(*SALES)


def _collapse_duplicates(sales: DataFrame) -> DataFrame:
    """Merge duplicate sales, counting extra copies in ``n_extra`` and keeping any outlier flag."""
    min_aggs = [
        F.min(name).alias(name) for name in sales.columns if name not in SALES_FEED
    ]
    return sales.groupBy(*SALES_FEED).agg(*min_aggs, (count("*") - 1).alias("n_extra"))

"""Fact table refreshes, incremental loads and corrections."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from loadbay.errors import CountMismatchError
from loadbay.operators.changelog import INSERT
from loadbay.operators.counts import union_all
from loadbay.plans import fact_writes, facts
from loadbay.plans.changes import apply_log
from loadbay.plans.corrections import apply_corrections
from loadbay.plans.fact_writes import (
    AUDITED_ON_UPDATE,
    CHANGE_AUDIT,
    COUNT_LOG,
    FACTS,
    INSERT_AUDIT,
    AUDIT_STAMP_COLUMNS,
)
from loadbay.plans.facts import DATED_FACTS
from loadbay.plans.sales import SALES_TABLE, load_sales
from loadbay.queries.trial import (
    BATCH_ID,
    CUTOFF,
    SALES_LOAD_TABLES,
    STAMP,
    create_sandbox_warehouse,
)
from loadbay.schemas import SALES_FACTS
from loadbay.sources.tables import read_table, read_tables
from loadbay.sources.warehouse import Warehouse

EXTRACT_TABLE = "venta_extracto"
PREVIOUS_DAY_STAMP = replace(STAMP, at=datetime(2021, 1, 1))
CORRECTED_SALE, CORRECTED_PRICE = 10, 450
# Jobs recorded in the audit trail, in write order.
AUDIT_TRAIL_ORIGINS = [
    fact_writes.REFRESH,
    fact_writes.APPEND,
    fact_writes.CORRECTION,
    fact_writes.LOG,
    fact_writes.REPRICE,
    fact_writes.MANUAL,
]


def refresh_fact_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after a full refresh from sales, with every insert audited.

    Readers see the old table until the new table and its audit are fully written and their row
    counts match.
    """
    return _build_refreshed_warehouse(spark, data_dir).read(FACTS)


def refresh_fact_year_audited(
    spark: SparkSession, data_dir: str, year: int = 2020
) -> DataFrame:
    """Reload the fact table with one year and return the insert audit, with user and timestamp."""
    return (
        _build_refreshed_warehouse(spark, data_dir, year)
        .read(INSERT_AUDIT)
        .drop("origen")
    )


def append_fact_audited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one day's new sales and return the facts, insert audit and row count log.

    Refreshes the facts, loads the sales feed and runs the append twice; the second run is a no-op.
    ``tabla`` identifies each row's source table, and columns missing from that table are null.
    """
    warehouse = _build_appended_warehouse(spark, data_dir)
    facts.append_facts(warehouse, STAMP)
    tables = [
        _read_with_table_name(warehouse, table)
        for table in (FACTS, INSERT_AUDIT, COUNT_LOG)
    ]
    aligned_tables = (
        df.withColumnRenamed("fecha_hora", "fechamodificacion") for df in tables
    )
    count_columns = ["id_registro", "cantidadregistros"]
    return union_all(aligned_tables, fill_missing=True).select(
        "tabla", *SALES_FACTS, *count_columns, *AUDIT_STAMP_COLUMNS
    )


def fact_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit entries and final rows of a fact table after six kinds of write.

    ``write_no`` is 1 for the refresh, 2 for the append, 3 for snapshot corrections, 4 for the
    transaction log, 5 for outlier repricing and 6 for a manual price update. Replaying the log at
    the end is a no-op. ``operacion`` is 'I' for an inserted row, 'U' or 'D' for a before image, and
    'F' for a final row. Raises ``CountMismatchError`` if the audits and facts do not reconcile.
    """
    warehouse = _build_appended_warehouse(spark, data_dir)
    snapshot, log = read_tables(spark, data_dir, "venta_novedades", "bitacora")
    apply_corrections(warehouse, snapshot, STAMP, max_share=1)
    apply_log(warehouse, log, CUTOFF)
    facts.reprice_outliers(
        warehouse, *map(warehouse.read, ["aux_venta", "producto"]), STAMP
    )
    _set_price(warehouse, CORRECTED_SALE, CORRECTED_PRICE)
    apply_log(warehouse, log, CUTOFF)
    if not (counts := facts.reconcile_with_audit(warehouse).first()).agrees:
        raise CountMismatchError(
            f"the audits do not account for the facts: {counts.asDict()}"
        )
    tables = [
        warehouse.read(INSERT_AUDIT).withColumn("operacion", lit(INSERT)),
        warehouse.read(CHANGE_AUDIT),
        warehouse.read(FACTS).withColumn("operacion", lit("F")),
    ]
    write_no = (
        array_position(lit(AUDIT_TRAIL_ORIGINS), col("origen"))
        .cast("int")
        .alias("write_no")
    )
    output_columns = [
        write_no,
        "operacion",
        "idventa",
        *AUDITED_ON_UPDATE,
        *AUDIT_STAMP_COLUMNS,
    ]
    return union_all(tables, fill_missing=True).select(*output_columns)


def reconcile_fact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, apply the log, then reconcile the fact count with audited inserts and deletes."""
    warehouse = _build_refreshed_warehouse(spark, data_dir)
    apply_log(warehouse, read_table(spark, data_dir, "bitacora"), CUTOFF)
    return facts.reconcile_with_audit(warehouse)


def audited_price_update(
    spark: SparkSession,
    data_dir: str,
    sale_id: int = CORRECTED_SALE,
    price: int = CORRECTED_PRICE,
) -> DataFrame:
    """Update one sale's price and return the fact table with the audit log of previous values.

    ``tabla`` identifies each row's source table. Only files containing the sale are rewritten.
    """
    warehouse = create_sandbox_warehouse(spark, data_dir, fact_venta="venta")
    _set_price(warehouse, sale_id, price)
    updated_facts = _read_with_table_name(warehouse, FACTS).select(
        "tabla", "idventa", *AUDITED_ON_UPDATE
    )
    audit_entries = _read_with_table_name(warehouse, CHANGE_AUDIT).select(
        "tabla", *AUDITED_ON_UPDATE, *AUDIT_STAMP_COLUMNS
    )
    return updated_facts.unionByName(audit_entries, allowMissingColumns=True)


def bulk_reprice_audited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk update logged price outliers to the list price and return their previous values."""
    warehouse = create_sandbox_warehouse(spark, data_dir, fact_venta="venta")
    exceptions, products = read_tables(spark, data_dir, "aux_venta", "producto")
    audit_entries = facts.reprice_outliers(warehouse, exceptions, products, STAMP)
    return audit_entries.select(
        "idventa", *AUDITED_ON_UPDATE, "precio_nuevo", *AUDIT_STAMP_COLUMNS
    )


def load_fact_inicial(
    spark: SparkSession, data_dir: str, first_run_through: date = date(2019, 12, 31)
) -> DataFrame:
    """Return the calendar-keyed facts after an initial load, an incremental load and a no-op rerun.

    Each run appends sales newer than the latest loaded date; ``carga`` records the run number.
    """
    warehouse = create_sandbox_warehouse(spark, data_dir)
    sales, calendar = read_tables(spark, data_dir, "venta", "calendario")
    sources = [sales.where(col("fecha") <= first_run_through), sales, sales]
    for run_number, source in enumerate(sources, start=1):
        facts.load_dated_facts(warehouse, source, calendar, run_number)
    return warehouse.read(DATED_FACTS)


def reload_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2020, 6, 30),
    last: date = date(2020, 12, 31),
) -> DataFrame:
    """Return a sales extract after overwriting an inclusive date range with rows from the feed.

    Overwriting instead of appending prevents duplicates on the boundary date and on reruns.
    """

    def read_extract(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table).withColumn("origen", lit(table))
        return df.select("idventa", "fecha", "idsucursal", "idproducto", "origen")

    warehouse = create_sandbox_warehouse(spark, data_dir)
    with warehouse.transaction() as transaction:
        transaction.replace(EXTRACT_TABLE, read_extract("venta"))
    facts.reload_dates(
        warehouse, EXTRACT_TABLE, read_extract("venta_novedades"), first, last, STAMP
    )
    return warehouse.read(EXTRACT_TABLE)


def _build_refreshed_warehouse(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> Warehouse:
    warehouse = create_sandbox_warehouse(spark, data_dir, fact_venta="venta")
    facts.refresh_facts(warehouse, read_table(spark, data_dir, "venta"), STAMP, year)
    return warehouse


def _build_appended_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_sandbox_warehouse(
        spark, data_dir, *SALES_LOAD_TABLES, fact_venta="venta"
    )
    facts.refresh_facts(warehouse, warehouse.read(SALES_TABLE), PREVIOUS_DAY_STAMP)
    load_sales(warehouse, read_table(spark, data_dir, "venta_novedades"), BATCH_ID)
    facts.append_facts(warehouse, STAMP)
    return warehouse


def _set_price(warehouse: Warehouse, sale_id: int, price: int) -> None:
    facts.update_facts(
        warehouse, col("idventa") == sale_id, {"precio": lit(price)}, STAMP
    )


def _read_with_table_name(warehouse: Warehouse, table: str) -> DataFrame:
    return warehouse.read(table).withColumn("tabla", lit(table))

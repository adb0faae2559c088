"""Audit trails of inserts, updates and table sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.membership import filter_new_rows
from loadbay.plans import trails
from loadbay.plans.customers import load_customers
from loadbay.queries.trial import (
    BATCH_ID,
    CUSTOMER_LOAD_TABLES,
    STAMP,
    create_sandbox_warehouse,
)
from loadbay.sources.tables import read_table, read_tables
from loadbay.sources.warehouse import Warehouse

# Maps each name in the size log to its source fact table: sales, expenses and purchases.
COUNTED_TABLES = {"venta": "venta", "gasto": "orders", "compra": "lineitem"}


def running_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's row count after each logged insert, with user and timestamp."""
    return _build_warehouse_with_count_log(spark, data_dir).read(trails.COUNT_LOG)


def rollup_count_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the per-insert count log to one row per day."""
    return trails.roll_up_count_log(_build_warehouse_with_count_log(spark, data_dir))


def snapshot_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the fact tables' row counts and return the size log."""
    warehouse = create_sandbox_warehouse(spark, data_dir, **COUNTED_TABLES)
    trails.log_table_sizes(warehouse, list(COUNTED_TABLES), STAMP)
    return warehouse.read(trails.SIZE_LOG)


def audit_before_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the before image of each logged fact update or delete, with user and timestamp.

    No-op updates are also logged, matching the behavior of a database trigger.
    """
    sales, change_log = read_tables(spark, data_dir, "venta", "bitacora")
    before_images = trails.log_before_images(
        create_sandbox_warehouse(spark, data_dir), sales, change_log
    )
    return before_images.drop("precio_nuevo", "origen")


def audit_old_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new customer and product ids for each logged sale update."""
    return trails.get_reassignments(*read_tables(spark, data_dir, "venta", "bitacora"))


def audit_inserted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered audit row, with user and timestamp, for each customer the load inserts."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *CUSTOMER_LOAD_TABLES)
    merged = load_customers(
        warehouse, read_table(spark, data_dir, "cliente_novedades"), BATCH_ID
    )
    return trails.log_inserted_customers(warehouse, merged, STAMP, BATCH_ID)


def audit_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered audit message for each feed row whose customer is not in the master.

    A message that is null or exceeds the log's 50-character limit is reported, not truncated.
    """
    feed, customer_master = read_tables(spark, data_dir, "cliente_novedades", "cliente")
    inserted = filter_new_rows(
        feed, customer_master.withColumnRenamed("idcliente", "id"), "id"
    )
    return trails.log_insert_messages(
        create_sandbox_warehouse(spark, data_dir), inserted, STAMP, BATCH_ID
    )


def _build_warehouse_with_count_log(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_sandbox_warehouse(spark, data_dir)
    sales, change_log = read_tables(spark, data_dir, "venta", "bitacora")
    trails.log_running_counts(warehouse, change_log, starting_size=sales.count())
    return warehouse

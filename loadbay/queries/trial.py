"""Sandbox warehouses for running jobs against a data directory without modifying it."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import SparkSession

from loadbay.operators.audit import Stamp
from loadbay.schemas import TABLES
from loadbay.sources.scratch import new_scratch_path
from loadbay.sources.tables import table_path
from loadbay.sources.warehouse import Warehouse

# Default batch date, audit user and timestamp, and log cutoff for queries.
BATCH_DATE = date(2021, 1, 2)
BATCH_ID = BATCH_DATE.isoformat()
STAMP = Stamp("etl", datetime(2021, 1, 2))
CUTOFF = datetime(2020, 12, 1)
# A snapshot missing more than this fraction of the stored rows is rejected as truncated.
MAX_MISSING_SHARE = 0.5

# The initial tables required by each type of load.
CUSTOMER_LOAD_TABLES = ("cliente", "aux_localidad")
SALES_LOAD_TABLES = ("venta", "aux_venta", "producto")
DAILY_LOAD_TABLES = CUSTOMER_LOAD_TABLES + SALES_LOAD_TABLES


def create_sandbox_warehouse(
    spark: SparkSession, data_dir: str, *tables: str, **sources: str
) -> Warehouse:
    """Create a warehouse in shared scratch space, seeded with tables from ``data_dir``.

    The tables are registered in place, without copying. A keyword argument seeds a table from a
    differently named source table, as in ``fact_venta="venta"``.
    """
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    if source_by_table := {table: table for table in tables} | sources:
        with warehouse.transaction() as transaction:
            for table, source in source_by_table.items():
                columns = TABLES.get(table) or TABLES.get(source)
                transaction.adopt(table, table_path(data_dir, source), columns)
    return warehouse

"""The incremental sales load and the daily batch that runs it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.joins import lookup
from loadbay.operators.membership import split_snapshot
from loadbay.operators.skew import salted_lookup
from loadbay.plans import daily, repairs, sales
from loadbay.plans.customers import load_customers
from loadbay.plans.daily import DailyLoad
from loadbay.plans.quality import AUDIT_DIMENSION, AUDIT_KEY
from loadbay.plans.sequences import SALE_KEYS, assign_sale_keys
from loadbay.plans.staging import restore_inbox
from loadbay.plans.summaries import compute_daily_totals
from loadbay.queries.trial import (
    BATCH_ID,
    BATCH_DATE,
    DAILY_LOAD_TABLES,
    SALES_LOAD_TABLES,
    STAMP,
    create_sandbox_warehouse,
)
from loadbay.schemas import SALES
from loadbay.sources.scratch import new_scratch_path
from loadbay.sources.tables import read_feeds, read_table, read_tables
from loadbay.sources.warehouse import Warehouse


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new sales appended by a load, cleaned and re-keyed, with outliers flagged as 0.

    A missing price defaults to the list price and a missing quantity to 1; rows where either is
    unparseable are quarantined. A sale is an outlier if a measure is negative or more than three
    standard deviations from the mean of its product's new sales, or if an earlier load logged it
    as one.
    """
    return _loaded(spark, data_dir).sales


def log_sales_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exception log entries added by a sales load, one per sale and reason.

    ``motivo`` is 1 for a missing quantity, 2 for a quantity outlier and 3 for a price outlier. The
    sales are still loaded; the log is only for review.
    """
    return _loaded(spark, data_dir).exceptions


def malformed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new sales quarantined for an unparseable measure, with their raw text."""
    return _loaded(spark, data_dir).malformed


def sales_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-product price and quantity bounds that a load used to detect outliers.

    The bounds explain each flag, and ``n_rows`` shows where a batch was too small to trigger the
    rule.
    """
    return _loaded(spark, data_dir).limits


def already_loaded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows skipped because their sale ID is already loaded, even if values changed."""
    feed, loaded = read_tables(spark, data_dir, "venta_novedades", "venta")
    _, skipped = split_snapshot(feed, loaded, "idventa")
    return skipped


def review_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged outliers with the load status of each sale.

    'unflagged' and 'not_loaded' indicate a load that was interrupted between writes.
    """
    return sales.get_outliers_with_status(
        *read_tables(spark, data_dir, "aux_venta", "venta")
    )


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers and then sales in one batch, and report table row counts before and after.

    Customers load first so that new sales can reference new customers. Every sale in the feed is
    skipped as already loaded, quarantined as malformed or orphaned, or appended.
    """
    load = DailyLoad(
        create_sandbox_warehouse(spark, data_dir, *DAILY_LOAD_TABLES), BATCH_DATE
    )
    load.run(*read_feeds(spark, data_dir))
    return load.report()


def nightly_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales appended by a full nightly batch, with customer locality and audit outcome.

    The batch registers new localities, loads customers, then screens and loads new sales. A failed
    screen does not reject the sale: it is logged as an error event and recorded in the audit
    dimension row that the sale references. ``n_facts`` counts the sales with that outcome.
    """
    warehouse = create_sandbox_warehouse(
        spark, data_dir, *DAILY_LOAD_TABLES, "localidad"
    )
    load = DailyLoad(warehouse, BATCH_DATE, register_towns=True, screen_sales=True)
    load.run(*read_feeds(spark, data_dir))
    customer_localities = warehouse.read("cliente").select("idcliente", "idlocalidad")
    enriched_sales = salted_lookup(
        load.written("venta"), customer_localities, "idcliente"
    )
    return lookup(enriched_sales, warehouse.read(AUDIT_DIMENSION), AUDIT_KEY).select(
        *SALES, "idlocalidad", AUDIT_KEY, "fecha_archivo", "failed_screens", "n_facts"
    )


def daily_load_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports and return the appended sales with customer age band and locality.

    All files load as one batch. Invalid lines are quarantined without affecting valid ones.
    """
    inbox = new_scratch_path(spark, "inbox")
    restore_inbox(read_table(spark, data_dir, "lineas_csv"), inbox)
    load = DailyLoad(
        create_sandbox_warehouse(spark, data_dir, *DAILY_LOAD_TABLES), BATCH_DATE
    )
    load.run_from_files(inbox)
    customers = load.warehouse.read("cliente").select(
        "idcliente", "rango_etario", "idlocalidad"
    )
    return salted_lookup(load.written("venta"), customers, "idcliente")


def daily_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily control totals after a load is stopped before the sales step, resumed and rerun.

    Each attempt reopens the warehouse, so it relies only on persisted state. The totals match a
    single uninterrupted load: no rows are lost or duplicated, including sales with a null ID.
    """
    root = create_sandbox_warehouse(spark, data_dir, *DAILY_LOAD_TABLES).root
    feeds = read_feeds(spark, data_dir)
    DailyLoad(Warehouse(spark, root), BATCH_DATE).prepare(*feeds)
    DailyLoad(Warehouse(spark, root), BATCH_DATE).run(*feeds)
    DailyLoad(Warehouse(spark, root), BATCH_DATE).run(*feeds)
    warehouse = Warehouse(spark, root)
    return compute_daily_totals(warehouse.read("venta"), warehouse.read("aux_venta"))


def backfill_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missed loads in delivery date order and return the run log.

    Each load starts from the state left by the previous one, as if it had run on schedule.
    """
    warehouse = create_sandbox_warehouse(spark, data_dir, *DAILY_LOAD_TABLES)
    daily.backfill(warehouse, *read_feeds(spark, data_dir))
    return daily.read_run_log(warehouse)


def release_orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphan sales released from quarantine once late-arriving customers are loaded."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *DAILY_LOAD_TABLES)
    customer_feed, sales_feed = read_feeds(spark, data_dir)
    sales.load_sales(
        warehouse, sales_feed, BATCH_ID, customers=warehouse.read("cliente")
    )
    load_customers(warehouse, customer_feed, BATCH_ID)
    return repairs.release_quarantined_orphans(warehouse)


def remove_doubled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate loaded sales and return those affected; ``n_extra`` counts the removed copies."""
    return repairs.deduplicate_sales(
        create_sandbox_warehouse(spark, data_dir, "venta"), STAMP
    )


def restore_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and return the sales that an interrupted load logged as outliers but left unflagged."""
    return repairs.restore_outlier_flags(
        create_sandbox_warehouse(spark, data_dir, "venta", "aux_venta")
    )


def assign_sequence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to the loaded sales, then to new sales in the feed.

    A redelivered sale keeps its key, and a late-arriving sale with a low ID does not change
    existing keys.
    """
    warehouse = create_sandbox_warehouse(spark, data_dir)
    for df in read_tables(spark, data_dir, "venta", "venta_novedades"):
        assign_sale_keys(warehouse, df)
    return warehouse.read(SALE_KEYS)


def _loaded(spark: SparkSession, data_dir: str) -> sales.LoadedSales:
    warehouse = create_sandbox_warehouse(spark, data_dir, *SALES_LOAD_TABLES)
    return sales.load_sales(
        warehouse, read_table(spark, data_dir, "venta_novedades"), BATCH_ID
    )

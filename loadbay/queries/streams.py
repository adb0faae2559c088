"""Queries that run each streaming job on a replay of its feed, restarting between deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from loadbay.functions.randomness import uniform
from loadbay.plans.daily import DELIVERY_DATE
from loadbay.plans.staging import restore_inbox
from loadbay.queries.trial import (
    BATCH_DATE,
    CUSTOMER_LOAD_TABLES,
    DAILY_LOAD_TABLES,
    SALES_LOAD_TABLES,
    create_sandbox_warehouse,
)
from loadbay.sources.scratch import new_scratch_path
from loadbay.sources.tables import read_table
from loadbay.sources.warehouse import Warehouse
from loadbay.streaming.activity import DailyCountsJob, SessionsJob
from loadbay.streaming.inbox import StreamJob
from loadbay.streaming.loads import CustomersJob, ExportsJob, SalesJob
from loadbay.streaming.replay import replay
from loadbay.streaming.replica import ReplicaJob
from loadbay.streaming.waiting import AwaitCustomersJob

# The change log has no delivery date, so its records are randomly assigned to this many batches
# and arrive out of order.
NUM_LOG_BATCHES = 3


def stream_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery exactly once as it arrives and return the appended sales.

    Later duplicates of a sale are dropped, but no sale is dropped for arriving late.
    """
    warehouse = create_sandbox_warehouse(spark, data_dir, *SALES_LOAD_TABLES)
    return _replay_stream(SalesJob, warehouse, data_dir, "venta_novedades")


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery in order and return the master with each customer's update count."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *CUSTOMER_LOAD_TABLES)
    return _replay_stream(CustomersJob, warehouse, data_dir, "cliente_novedades")


def stream_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a day's CSV files from a monitored inbox once marked ready, and return the run log."""
    job = ExportsJob(
        create_sandbox_warehouse(spark, data_dir, *DAILY_LOAD_TABLES),
        new_scratch_path(spark, "inbox"),
    )
    restore_inbox(
        read_table(spark, data_dir, "lineas_csv"), f"{job.inbox}/{BATCH_DATE}"
    )
    job.announce(BATCH_DATE)
    job.catch_up()
    return job.result()


def stream_sales_await_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose customer is missing from the master, and how long each was buffered.

    ``released_on`` is null if the customer has not arrived yet.
    """
    warehouse = create_sandbox_warehouse(spark, data_dir, "cliente")
    return _replay_stream(
        AwaitCustomersJob, warehouse, data_dir, "cliente_novedades", "venta_novedades"
    )


def stream_apply_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer replica after applying an out-of-order change log with duplicates.

    A stale record never overwrites a newer update or restores a deleted customer.
    """
    return _replay_stream(
        ReplicaJob,
        create_sandbox_warehouse(spark, data_dir, "cliente"),
        data_dir,
        "bitacora",
    )


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct sales per day, updating as late and redelivered rows arrive."""
    return _replay_stream(
        DailyCountsJob,
        create_sandbox_warehouse(spark, data_dir),
        data_dir,
        "venta_novedades",
    )


def stream_audit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's warehouse activity and count the operations per session.

    A session ends after more than 30 minutes of inactivity.
    """
    return _replay_stream(
        SessionsJob, create_sandbox_warehouse(spark, data_dir), data_dir, "bitacora"
    )


def _replay_stream(
    job_class: type[StreamJob], warehouse: Warehouse, data_dir: str, *feeds: str
) -> DataFrame:
    job = job_class(warehouse, new_scratch_path(warehouse.spark, "inbox"))
    tables = {feed: read_table(warehouse.spark, data_dir, feed) for feed in feeds}
    replay(
        job, tables, _assign_log_batch() if "bitacora" in feeds else col(DELIVERY_DATE)
    )
    return job.result()


def _assign_log_batch() -> Column:
    """Assign a random batch using the file row index, so duplicates can arrive separately."""
    return floor(uniform("drop", "secuencia", "_metadata.row_index") * NUM_LOG_BATCHES)

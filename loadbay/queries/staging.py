"""Staging queries for the daily CSV exports, whose raw lines are archived in ``lineas_csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.plans import staging
from loadbay.plans.staging import CUSTOMER_FILES, SALES_FILES, Source
from loadbay.queries.trial import create_sandbox_warehouse
from loadbay.sources.scratch import new_scratch_path
from loadbay.sources.tables import read_table


def stage_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table from the comma-separated sales files.

    A line must have ten fields, valid dates and ids that fit their types; otherwise it is
    quarantined with its file name. Price and quantity remain strings because the load cleans them.
    """
    return _stage_csv(spark, data_dir, SALES_FILES)


def stage_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table from the quoted, semicolon-separated customer files.

    Lines with malformed quotes, an invalid date or id, or text over its declared length are
    quarantined. An unclosed quote invalidates only its own line, and empty strings are preserved.
    """
    return _stage_csv(spark, data_dir, CUSTOMER_FILES)


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected line with its file, line number and rejection reason.

    The reason is ``fields``, ``date``, ``integer`` or ``length``, so the sender can fix the line.
    """
    lines = read_table(spark, data_dir, "lineas_csv")
    return staging.quarantine_archived_lines(
        create_sandbox_warehouse(spark, data_dir), lines
    )


def _stage_csv(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    with create_sandbox_warehouse(spark, data_dir).transaction() as transaction:
        inbox = new_scratch_path(spark, "inbox")
        staging.restore_inbox(
            read_table(spark, data_dir, "lineas_csv"), inbox, [source]
        )
        (staged,) = staging.stage_files(transaction, inbox, [source])
    return staged.select(*source.layout.columns)

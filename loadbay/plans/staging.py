"""Load daily CSV files into staging tables and quarantine invalid lines."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadbay.concurrency import run_concurrently
from loadbay.operators.counts import union_all
from loadbay.schemas import (
    CUSTOMER_FEED,
    CUSTOMER_FEED_LENGTHS,
    SALES_FEED,
    SALES_FEED_LENGTHS,
)
from loadbay.sources.delimited import (
    HEADER_LINE,
    LINE,
    CsvLayout,
    parse_lines,
    read_delimited,
    rejected_lines,
    valid_rows,
    write_lines,
)
from loadbay.sources.files import Files
from loadbay.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

LINE_QUARANTINE = "lineas_rechazadas"


@dataclass(frozen=True)
class Source:
    """A source system whose export files or directories in an inbox are prefixed with its name."""

    name: str
    layout: CsvLayout
    table: str

    def files_in(self, inbox: str) -> str:
        """Return the glob pattern for this source's exports."""
        return f"{inbox}/{self.name}*"


SALES_FILES = Source(
    "ventas",
    CsvLayout(SALES_FEED, ",", max_lengths=SALES_FEED_LENGTHS),
    "venta_novedades",
)
CUSTOMER_FILES = Source(
    "clientes",
    CsvLayout(CUSTOMER_FEED, ";", quoted=True, max_lengths=CUSTOMER_FEED_LENGTHS),
    "cliente_novedades",
)
SOURCES = (CUSTOMER_FILES, SALES_FILES)


def has_exports(spark: SparkSession, inbox: str) -> bool:
    """Return whether the inbox contains an export from any source."""
    return any(
        Files(spark, inbox).matching(source.files_in(inbox)) for source in SOURCES
    )


def stage_files(
    transaction: Transaction, inbox: str, sources: Sequence[Source] = SOURCES
) -> list[DataFrame]:
    """Overwrite each source's staging table with the inbox's valid lines and quarantine the rest.

    Returns the staged rows for each source, including their file name and line number.
    """
    staging_tasks = [
        partial(_stage_source, transaction, inbox, source) for source in sources
    ]
    staged_dfs, rejected_dfs = zip(*run_concurrently(transaction.spark, *staging_tasks))
    transaction.append(LINE_QUARANTINE, union_all(rejected_dfs))
    return list(staged_dfs)


def quarantine_archived_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append invalid archived lines to the quarantine table and return them."""
    data_lines = lines.where(col(LINE) != HEADER_LINE)
    rejected_dfs = [
        rejected_lines(parse_lines(_filter_lines_by_source(data_lines, s), s.layout))
        for s in SOURCES
    ]
    with warehouse.transaction() as transaction:
        return transaction.append(LINE_QUARANTINE, union_all(rejected_dfs))


def restore_inbox(
    lines: DataFrame, inbox: str, sources: Sequence[Source] = SOURCES
) -> None:
    """Rebuild the source files from archived lines so that they can be reloaded."""
    write_tasks = [
        partial(write_lines, _filter_lines_by_source(lines, s), f"{inbox}/{s.name}")
        for s in sources
    ]
    run_concurrently(lines.sparkSession, *write_tasks)


def _filter_lines_by_source(lines: DataFrame, source: Source) -> DataFrame:
    return lines.where(col("fuente") == source.name)


def _stage_source(
    transaction: Transaction, inbox: str, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Overwrite one source's staging table and return the staged rows and rejected lines."""
    parsed = read_delimited(transaction.spark, source.files_in(inbox), source.layout)
    staged = transaction.replace(source.table, valid_rows(parsed))
    log.info("staged %d rows of %s", staged.count(), source.name)
    return staged, rejected_lines(parsed)

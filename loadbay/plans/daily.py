"""Daily load of customers, then sales. It is idempotent and can be restarted at any point.

A batch is committed in two steps. The prepare step writes the updated customer master, the staged
sales, their exceptions and quarantined rows, and any new localities and error events. The finish
step appends the sales and marks the batch as finished, using only the prepare step's output.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from loadbay.concurrency import run_concurrently
from loadbay.errors import MissingDeliveryError, OrphanSalesError, UnfinishedBatchError
from loadbay.operators.counts import count_rows_per_table, union_all
from loadbay.operators.merge import ACTION, INSERTED, UPDATED
from loadbay.plans.customers import (
    MASTER,
    MergeCounts,
    get_known_customer_ids,
    merge_customers,
    require_customer_feed,
)
from loadbay.plans.localities import add_localities
from loadbay.plans.quality import update_audit_counts, log_failures
from loadbay.plans.sales import (
    EXCEPTIONS,
    MALFORMED,
    ORPHANS,
    SALES_TABLE,
    SalesBatch,
    require_sales_feed,
)
from loadbay.plans.staging import has_exports, stage_files
from loadbay.schemas import CUSTOMERS
from loadbay.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

RUN_LOG = "cargas"
DELIVERY_DATE = "fecha_archivo"
RUN_LOG_COLUMNS = {
    DELIVERY_DATE: "date",
    "customers_inserted": "bigint",
    "customers_updated": "bigint",
    "sales_skipped": "bigint",
    "sales_malformed": "bigint",
    "sales_orphaned": "bigint",
    "sales_appended": "bigint",
    "exceptions_logged": "bigint",
}
REPORTED_TABLES = (MASTER, SALES_TABLE, EXCEPTIONS, ORPHANS, MALFORMED)

_PREPARED = "daily/prepared/"
_FINISHED = "daily/finished/"


@dataclass(frozen=True)
class DailyLoad:
    """A batch load of one date's feeds into a warehouse.

    Attributes:
        fail_on_orphans: Fail instead of quarantining sales whose customer is not in the updated
            master. Nothing is committed, so the date can be rerun with corrected feeds.
        register_towns: Assign ids to localities missing from the lookup before loading customers.
        screen_sales: Run data quality checks on new sales. Each failure is logged as an error
            event, and each appended sale is stored with the audit dimension key of its result.
        whole_snapshots: False if the feeds are incremental. The result is the same, but the cost
            of the load then scales with the size of the delivery rather than of the warehouse.
    """

    warehouse: Warehouse
    batch_date: date
    fail_on_orphans: bool = False
    register_towns: bool = False
    screen_sales: bool = False
    whole_snapshots: bool = True

    def run(self, customers: DataFrame, sales: DataFrame) -> None:
        """Run the remaining steps of this batch. Rerunning a finished batch is a no-op."""
        self.prepare(customers, sales)
        self.finish()

    def run_from_files(self, input_dir: str) -> None:
        """Like ``run``, but read the feeds from all CSV files in ``input_dir``.

        Files are staged within the prepare step, so a failed batch rereads them on retry. A
        directory without feed files is rejected, as it would finish the date with nothing loaded.
        """

        def stage_and_prepare(transaction: Transaction) -> None:
            if not has_exports(transaction.spark, input_dir):
                raise MissingDeliveryError(
                    f"{input_dir} holds no customer or sales files"
                )
            self._prepare(transaction, *stage_files(transaction, input_dir))

        self.warehouse.once(self._prepared_label, stage_and_prepare)
        self.finish()

    def prepare(self, customers: DataFrame, sales: DataFrame) -> None:
        """Commit everything in the batch except the sales append, unless already committed."""
        require_customer_feed(customers)
        require_sales_feed(sales)
        self.warehouse.once(self._prepared_label, self._prepare, customers, sales)

    def finish(self) -> None:
        """Append the staged sales, unless already appended."""
        if not self.is_started():
            raise UnfinishedBatchError(
                f"the load of {self.batch_date} was never prepared"
            )
        self.warehouse.once(self._finished_label, self._append_sales)
        log.info("the load of %s is finished", self.batch_date)

    def is_started(self) -> bool:
        """Return whether the prepare step is committed, after which the feeds are not needed."""
        return self.warehouse.is_done(self._prepared_label)

    def is_finished(self) -> bool:
        """Return whether this batch is fully committed."""
        return self.warehouse.is_done(self._finished_label)

    def written(self, table: str) -> DataFrame:
        """Return the rows that this batch wrote to a table."""
        return self.warehouse.written(table, self._prepared_label, self._finished_label)

    def report(self) -> DataFrame:
        """Return each table's row counts before and after this batch, computed from stored data."""

        def count_table_rows(table: str) -> DataFrame:
            written = self.written(table)
            read = self.warehouse.read
            # The master's files are rewritten; the other tables are append-only.
            actions = (
                written
                if table == MASTER
                else written.withColumn(ACTION, lit(INSERTED))
            )
            return count_rows_per_table(
                rows_before=read(
                    table, dict(written.dtypes), before=self._prepared_label
                ),
                rows_added=actions.where(col(ACTION) == INSERTED),
                rows_updated=actions.where(col(ACTION) == UPDATED),
                rows_after=read(table, after=self._finished_label),
            ).select(lit(table).alias("tabla"), "*")

        return union_all(map(count_table_rows, REPORTED_TABLES))

    @property
    def _prepared_label(self) -> str:
        return f"{_PREPARED}{self.batch_date}"

    @property
    def _finished_label(self) -> str:
        return f"{_FINISHED}{self.batch_date}"

    def _prepare(
        self, transaction: Transaction, customers: DataFrame, sales: DataFrame
    ) -> None:
        if unfinished := get_unfinished_load(self.warehouse):
            raise UnfinishedBatchError(
                f"finish the load of {unfinished.batch_date} first"
            )
        # The updated master's ids are known up front, so both feeds can be processed concurrently.
        customer_ids = get_known_customer_ids(
            self.warehouse.read(MASTER, CUSTOMERS), customers
        )
        merge_counts, (batch, exceptions, orphans, malformed) = run_concurrently(
            transaction.spark,
            lambda: self._write_customers(transaction, customers),
            lambda: self._stage_sales(transaction, sales, customer_ids),
        )
        if self.fail_on_orphans and (n_orphans := orphans.count()):
            raise OrphanSalesError(
                f"{n_orphans} sales of {self.batch_date} have no known customer"
            )
        counts = count_rows_per_table(
            sales_fed=sales,
            sales_new=batch.prepared,
            sales_malformed=malformed,
            sales_orphaned=orphans,
            exceptions_logged=exceptions,
        ).withColumns(
            {
                DELIVERY_DATE: lit(self.batch_date),
                "customers_inserted": lit(merge_counts.inserted).cast("bigint"),
                "customers_updated": lit(merge_counts.updated).cast("bigint"),
                "sales_skipped": expr("sales_fed - sales_new"),
                "sales_appended": expr("sales_new - sales_malformed - sales_orphaned"),
            }
        )
        transaction.append(RUN_LOG, counts.select(*RUN_LOG_COLUMNS))

    def _write_customers(
        self, transaction: Transaction, customers: DataFrame
    ) -> MergeCounts:
        if self.register_towns:
            add_localities(transaction, customers)
        return merge_customers(
            transaction, customers, whole_snapshot=self.whole_snapshots
        )

    def _stage_sales(
        self, transaction: Transaction, sales: DataFrame, customer_ids: DataFrame
    ) -> tuple[SalesBatch, DataFrame, DataFrame, DataFrame]:
        """Stage the batch and write its exceptions, orphans and malformed rows; return all four."""
        if DELIVERY_DATE not in sales.columns:
            sales = sales.withColumn(DELIVERY_DATE, lit(self.batch_date))
        options = {
            "whole_snapshot": self.whole_snapshots,
            "screened": self.screen_sales,
        }
        batch = SalesBatch.stage(transaction, sales, customer_ids, **options)
        if batch.is_screened:
            log_failures(transaction, batch.prepared)
        error_tables = {
            EXCEPTIONS: batch.exceptions(),
            ORPHANS: batch.orphans(self.warehouse),
            MALFORMED: batch.malformed(),
        }
        return batch, *transaction.append_each(error_tables)

    def _append_sales(self, transaction: Transaction) -> None:
        batch = SalesBatch.published_as(self.warehouse, self._prepared_label)
        transaction.append(SALES_TABLE, batch.sales())
        if batch.is_screened:
            update_audit_counts(transaction, batch.accepted())


def get_started_loads(warehouse: Warehouse) -> list[DailyLoad]:
    """Return the loads whose prepare step is committed, in run order."""
    return [
        DailyLoad(warehouse, date.fromisoformat(label.removeprefix(_PREPARED)))
        for label in warehouse.labels()
        if label.startswith(_PREPARED)
    ]


def get_unfinished_load(warehouse: Warehouse) -> DailyLoad | None:
    """Return the prepared but unfinished load, if any. It blocks others, so it must be the last."""
    loads = get_started_loads(warehouse)
    return loads[-1] if loads and not loads[-1].is_finished() else None


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Read the run log, which has one row of customer and sales counts per load."""
    return warehouse.read(RUN_LOG, RUN_LOG_COLUMNS)


def get_delivery_dates(feeds: Sequence[DataFrame]) -> list[date]:
    """Return the distinct delivery dates across all feeds, oldest first."""
    dates = union_all(feed.select(DELIVERY_DATE) for feed in feeds).distinct()
    return sorted(day for (day,) in dates.collect())


def backfill(warehouse: Warehouse, customers: DataFrame, sales: DataFrame) -> None:
    """Load every delivery in the feeds that is not yet finished, in date order."""
    if unfinished := get_unfinished_load(warehouse):
        unfinished.finish()
    for batch_date in get_delivery_dates([customers, sales]):
        in_batch = col(DELIVERY_DATE) == batch_date
        load = DailyLoad(warehouse, batch_date, whole_snapshots=False)
        load.run(customers.where(in_batch), sales.where(in_batch))

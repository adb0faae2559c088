"""Streaming jobs that run the sales, customer and daily loads on each incoming delivery."""

from __future__ import annotations

from abc import abstractmethod
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date, zeroifnull

from loadbay.operators.joins import lookup
from loadbay.plans.customers import MASTER, REPLACED, merge_customers
from loadbay.plans.daily import (
    DELIVERY_DATE,
    DailyLoad,
    get_delivery_dates,
    read_run_log,
)
from loadbay.plans.sales import SALES_TABLE, append_sales
from loadbay.schemas import CUSTOMERS, SALES
from loadbay.sources.files import Files
from loadbay.sources.tables import empty_table
from loadbay.sources.warehouse import Transaction
from loadbay.streaming.inbox import StreamJob


class DeliveryJob(StreamJob):
    """Base class for jobs that load one delivery at a time, even if a micro-batch contains several.

    This makes the output independent of when the job runs.
    """

    @abstractmethod
    def load(
        self, transaction: Transaction, feed_df: DataFrame, delivery_date: date
    ) -> None:
        """Write one delivery."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        for delivery_date in get_delivery_dates([batch_df]):
            feed_df = batch_df.where(col(DELIVERY_DATE) == delivery_date)
            self.warehouse.once(
                self.label(batch_id, delivery_date), self.load, feed_df, delivery_date
            )


class SalesJob(DeliveryJob):
    """Load sales deliveries, computing outlier statistics separately for each one."""

    name = "sales"

    def source(self) -> DataFrame:
        return self.read_inbox("venta_novedades")

    def load(
        self, transaction: Transaction, feed_df: DataFrame, delivery_date: date
    ) -> None:
        append_sales(
            transaction, feed_df, whole_snapshot=False, _delivery=lit(delivery_date)
        )

    def result(self) -> DataFrame:
        """Return the sales appended by this job, with their delivery dates."""
        labels = [
            label
            for label in self.warehouse.labels()
            if label.startswith(self.label(""))
        ]
        if not labels:
            return empty_table(self.spark, {**SALES, DELIVERY_DATE: "date"})
        return self.warehouse.written(SALES_TABLE, *labels).withColumnRenamed(
            "_delivery", DELIVERY_DATE
        )


class CustomersJob(DeliveryJob):
    """Upsert customer deliveries into the master table sequentially."""

    name = "customers"

    def source(self) -> DataFrame:
        return self.read_inbox("cliente_novedades")

    def load(
        self, transaction: Transaction, feed_df: DataFrame, delivery_date: date
    ) -> None:
        merge_customers(transaction, feed_df, whole_snapshot=False)

    def result(self) -> DataFrame:
        """Return the master table with the number of loads that updated each customer."""
        update_counts_df = (
            self.warehouse.read(REPLACED, CUSTOMERS).groupBy("idcliente").count()
        )
        joined_df = lookup(
            self.warehouse.read(MASTER, CUSTOMERS), update_counts_df, "idcliente"
        )
        return joined_df.select(
            *CUSTOMERS, zeroifnull("count").cast("int").alias("n_updates")
        )


class ExportsJob(StreamJob):
    """Run the daily load on the CSV files in ``<inbox>/<date>`` once that date is marked ready.

    A daily export spans many files from two systems, and its outlier statistics need them all. The
    stream therefore watches marker files, ``<inbox>/ready/*.txt``, that each contain a date.

    A marker without data files fails the job and leaves the date pending. Spark replays the marker
    on restart, and the files are loaded if they have arrived by then.
    """

    name = "exports"

    def announce(self, day: date) -> None:
        """Write the marker file signalling that all files for a date are in the inbox."""
        Files(self.spark, self.inbox).create_text(
            f"{self.folder('ready')}/{day}.txt", f"{day}\n"
        )

    def source(self) -> DataFrame:
        markers_df = self.spark.readStream.text(
            self.folder("ready"), pathGlobFilter="*.txt"
        )
        return markers_df.where("trim(value) != ''").select(
            to_date("value").alias(DELIVERY_DATE)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        for delivery_date in get_delivery_dates([batch_df]):
            DailyLoad(self.warehouse, delivery_date).run_from_files(
                f"{self.inbox}/{delivery_date}"
            )

    def result(self) -> DataFrame:
        """Return the run log of the daily loads."""
        return read_run_log(self.warehouse)

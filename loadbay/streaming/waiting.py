"""Late-arriving dimension handling for sales that arrive before their customer record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest

from loadbay.concurrency import run_concurrently
from loadbay.operators.joins import lookup
from loadbay.operators.membership import mark_in_dimension
from loadbay.plans.customers import MASTER
from loadbay.plans.daily import DELIVERY_DATE
from loadbay.schemas import CUSTOMERS, TABLES
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Transaction
from loadbay.streaming.inbox import StreamJob

CUSTOMER_ARRIVALS_TABLE = "cliente_llegada"
PENDING_SALES_TABLE = "venta_retenida"
RELEASED_SALES_TABLE = "venta_liberada"

_SALE_COLUMNS = TABLES["venta_novedades"]
_ARRIVAL_COLUMNS = {"idcliente": "bigint", "arrived_on": "date"}


class AwaitCustomersJob(StreamJob):
    """Buffer sales whose customer is not in the master table, and release them when it arrives.

    Pending sales never expire. They are stored in a table rather than in keyed state, so there is
    no limit per customer. Sales and customers may be split across batches in any way, as long as
    customer deliveries arrive in date order.
    """

    name = "await-customers"

    def source(self) -> DataFrame:
        customers_df = self.read_inbox("cliente_novedades").select(
            col("id").alias("idcliente"), col(DELIVERY_DATE).alias("arrived_on")
        )
        return self.read_inbox("venta_novedades").unionByName(
            customers_df, allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.once(self.label(batch_id), self._release, batch_df)

    def result(self) -> DataFrame:
        """Return sales that arrived before their customer, with a null release date if pending."""
        released_df = self.warehouse.read(
            RELEASED_SALES_TABLE, {**_SALE_COLUMNS, "released_on": "date"}
        )
        sales_df = released_df.unionByName(
            self.warehouse.read(PENDING_SALES_TABLE, _SALE_COLUMNS),
            allowMissingColumns=True,
        )
        days_held = datediff("released_on", DELIVERY_DATE).alias("days_held")
        return sales_df.select(
            "idventa", "idcliente", DELIVERY_DATE, "released_on", days_held
        )

    def _release(self, transaction: Transaction, batch_df: DataFrame) -> None:
        master_df = self.warehouse.read(MASTER, CUSTOMERS)
        prior_arrivals_df = self.warehouse.read(
            CUSTOMER_ARRIVALS_TABLE, _ARRIVAL_COLUMNS
        )
        flagged_df = mark_in_dimension(
            batch_df.where("idcliente IS NOT NULL"), "idcliente", known=master_df
        )
        unmatched_df = materialize(flagged_df.where("NOT known"))
        new_arrivals_df = unmatched_df.where("arrived_on IS NOT NULL").select(
            *_ARRIVAL_COLUMNS
        )
        first_arrival = F.min("arrived_on").alias("arrived_on")
        arrivals_df = transaction.replace(
            CUSTOMER_ARRIVALS_TABLE,
            prior_arrivals_df.unionByName(new_arrivals_df)
            .groupBy("idcliente")
            .agg(first_arrival),
        )
        sales_df = unmatched_df.where("arrived_on IS NULL").select(*_SALE_COLUMNS)
        pending_df = lookup(
            self.warehouse.read(PENDING_SALES_TABLE, _SALE_COLUMNS).unionByName(
                sales_df
            ),
            arrivals_df,
            "idcliente",
        )
        released_df = pending_df.where("arrived_on IS NOT NULL").select(
            *_SALE_COLUMNS, greatest("arrived_on", DELIVERY_DATE).alias("released_on")
        )
        run_concurrently(
            self.spark,
            lambda: transaction.append(RELEASED_SALES_TABLE, released_df),
            lambda: transaction.replace(
                PENDING_SALES_TABLE,
                pending_df.where("arrived_on IS NULL").select(*_SALE_COLUMNS),
            ),
        )

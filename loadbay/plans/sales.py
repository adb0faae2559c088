"""Incremental sales load: select new sales, clean them, log and flag outliers, and append."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    struct,
    trim,
    when,
)

from loadbay.functions.numbers import composite_key
from loadbay.functions.parsing import parse_decimal, parse_integer
from loadbay.functions.text import is_blank, strip_carriage_returns
from loadbay.operators.joins import lookup, min_per_key
from loadbay.operators.membership import (
    KeySet,
    mark_in_dimension,
    mark_present,
    split_snapshot,
)
from loadbay.operators.outliers import is_outside_limits, compute_sigma_limits
from loadbay.plans.quality import AUDIT_KEY, with_screen_results
from loadbay.schemas import MONEY, SALES, SALES_EXCEPTIONS, SALES_FEED
from loadbay.sources.partitions import cluster_by_day
from loadbay.sources.tables import require_columns
from loadbay.sources.warehouse import Transaction, Warehouse

SALES_TABLE = "venta"
PRODUCTS = "producto"
EXCEPTIONS = "aux_venta"
PREPARED = "venta_preparada"
OUTLIER_LIMITS = "venta_limites"
MALFORMED = "venta_malformada"
ORPHANS = "venta_huerfana"

# Orphans also record their batch number, and whether that batch loaded other rows of the same sale.
ORPHAN_COLUMNS = {**SALES, "lote": "bigint", "cargada_en_parte": "boolean"}

# Reason codes for the exception log's ``motivo`` column.
MISSING_QUANTITY = 1
QUANTITY_OUTLIER = 2
PRICE_OUTLIER = 3
# Values of the ``outlier`` column. Outliers are 0 so that the column can weight a measure.
OUTLIER, NORMAL = 0, 1
DEFAULT_QUANTITY = 1
# Employee codes repeat across branches, so the key is branch * EMPLOYEES_PER_BRANCH + code.
EMPLOYEES_PER_BRANCH = 1_000_000


def require_sales_feed(feed: DataFrame) -> None:
    """Raise if any required sales feed column is missing."""
    require_columns(feed, SALES_FEED, "sales feed")


def employee_key(branch: str = "idsucursal", code: str = "idempleado") -> Column:
    """Build the composite employee key from the branch id and employee code."""
    return composite_key(col(branch), col(code), EMPLOYEES_PER_BRANCH)


def get_list_prices(products: DataFrame, output_column: str) -> DataFrame:
    """Return each product's lowest catalogue price in ``output_column``."""
    return min_per_key(products, "idproducto", "precio").withColumnRenamed(
        "precio", output_column
    )


def get_logged_outliers(exceptions: DataFrame) -> DataFrame:
    """Return the exception log entries for quantity and price outliers."""
    return exceptions.where(col("motivo").isin(QUANTITY_OUTLIER, PRICE_OUTLIER))


def filter_new_sales(feed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the feed rows whose sale id is null or not yet loaded, unmodified."""
    new_sales, _ = split_snapshot(feed, loaded, "idventa")
    return new_sales


def parse_measures(feed: DataFrame) -> DataFrame:
    """Parse the price and quantity strings into numeric columns.

    A blank price defaults to 0. A blank quantity defaults to 1 and sets ``quantity_missing``.
    Unparseable values become null, in which case ``raw`` holds both original strings.
    """
    price_text = trim("precio")
    quantity_text = trim(strip_carriage_returns("cantidad"))
    parsed = feed.withColumns(
        {
            "_price": when(is_blank(price_text), 0).otherwise(
                parse_decimal(price_text, MONEY)
            ),
            "_quantity": when(is_blank(quantity_text), DEFAULT_QUANTITY).otherwise(
                parse_integer(quantity_text, "int")
            ),
            "quantity_missing": is_blank(quantity_text),
        }
    )
    price = col("_price")
    quantity = col("_quantity")
    raw = when(price.isNull() | quantity.isNull(), struct("precio", "cantidad"))
    typed = parsed.withColumns({"raw": raw, "precio": price, "cantidad": quantity})
    return typed.drop("_price", "_quantity")


def repair_measures(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Apply ``parse_measures`` and replace blank or zero prices with the list price, if any."""
    with_prices = lookup(
        parse_measures(feed), get_list_prices(products, "_list_price"), "idproducto"
    )
    price = coalesce(when(col("precio") == 0, col("_list_price")), "precio")
    return with_prices.withColumn("precio", price).drop("_list_price")


def prepare_sales(
    warehouse: Warehouse,
    feed: DataFrame,
    customers: DataFrame | None = None,
    whole_snapshot: bool = True,
    screened: bool = False,
) -> DataFrame:
    """Return the feed's new sales, cleaned and enriched with flags from warehouse lookups.

    ``logged_before`` flags sales that an earlier run logged as outliers. If ``customers`` is
    provided, ``orphan`` flags sales whose customer is missing from it.

    Args:
        whole_snapshot: Set to False when the feed is small relative to the warehouse, to filter
            existing data to the feed's ids before any shuffle. Does not affect the result.
        screened: Whether to add quality screen results, evaluated on each row's raw values.
    """
    loaded = warehouse.read(SALES_TABLE, SALES)
    logged_outliers = get_logged_outliers(warehouse.read(EXCEPTIONS, SALES_EXCEPTIONS))
    if not whole_snapshot:
        loaded, logged_outliers = map(
            KeySet(feed, "idventa").narrow, (loaded, logged_outliers)
        )
        if customers is not None:
            customers = KeySet(feed, "idcliente").narrow(customers)
    incoming = (
        feed.select(*SALES_FEED, "fecha_archivo")
        if screened
        else feed.select(*SALES_FEED)
    )
    new_sales, _ = split_snapshot(
        incoming, loaded, "idventa", logged_before=logged_outliers
    )
    screened_sales = with_screen_results(new_sales) if screened else new_sales
    repaired = repair_measures(screened_sales, warehouse.read(PRODUCTS))
    if customers is None:
        return repaired.withColumn("orphan", lit(False))
    marked = mark_in_dimension(repaired, "idcliente", _known=customers)
    return marked.withColumn("orphan", isnotnull("idcliente") & ~col("_known")).drop(
        "_known"
    )


@dataclass(frozen=True)
class SalesBatch:
    """Staged ``prepare_sales`` rows and outlier limits for one load, and their derived outputs.

    The staged data no longer depends on warehouse state, so the outputs stay the same even after
    part of the batch has been written.
    """

    prepared: DataFrame
    limits: DataFrame

    @classmethod
    def stage(
        cls,
        transaction: Transaction,
        feed: DataFrame,
        customers: DataFrame | None,
        **options: bool,
    ) -> SalesBatch:
        """Stage the ``prepare_sales`` output and compute outlier limits from the new sales only."""
        require_sales_feed(feed)
        new_sales = prepare_sales(transaction.warehouse, feed, customers, **options)
        prepared = transaction.replace(PREPARED, cluster_by_day(new_sales))
        limits = compute_sigma_limits(
            prepared.where("raw IS NULL"), "idproducto", ["precio", "cantidad"]
        )
        return cls(prepared, transaction.replace(OUTLIER_LIMITS, limits))

    @classmethod
    def published_as(cls, warehouse: Warehouse, label: str) -> SalesBatch:
        """Read the batch staged by the transaction with the given label."""
        return cls(
            warehouse.written(PREPARED, label), warehouse.written(OUTLIER_LIMITS, label)
        )

    @property
    def is_screened(self) -> bool:
        """Whether the rows include quality screen results."""
        return AUDIT_KEY in self.prepared.columns

    def accepted(self) -> DataFrame:
        """Return the prepared rows that are neither malformed nor orphaned."""
        return self.prepared.where("raw IS NULL AND NOT orphan")

    def sales(self) -> DataFrame:
        """Return the rows to append, including flagged outliers, with the audit key if screened."""
        audit_key = [AUDIT_KEY] if self.is_screened else []
        return self._flagged.where("NOT orphan").select(*SALES, *audit_key)

    def orphans(self, warehouse: Warehouse) -> DataFrame:
        """Return otherwise valid rows with an unknown customer, as the next quarantine batch."""
        orphan_sales = self._flagged.where("orphan")
        batch_number = lit(len(warehouse.history(ORPHANS))).cast("bigint")
        marked = mark_present(orphan_sales, "idventa", cargada_en_parte=self.accepted())
        return marked.withColumn("lote", batch_number).select(*ORPHAN_COLUMNS)

    def malformed(self) -> DataFrame:
        """Return the rows with an unparseable price or quantity, with their original values."""
        malformed_sales = self.prepared.where("raw IS NOT NULL").drop(
            "precio", "cantidad"
        )
        return malformed_sales.select("*", "raw.*").select(*SALES_FEED)

    def exceptions(self) -> DataFrame:
        """Return one log entry per sale and reason, keeping the feed's original employee code."""
        reasons = array(
            when(col("quantity_missing"), MISSING_QUANTITY),
            when(col("odd_quantity"), QUANTITY_OUTLIER),
            when(col("odd_price"), PRICE_OUTLIER),
        )
        logged_quantity = when(col("motivo") == MISSING_QUANTITY, 0).otherwise(
            col("cantidad")
        )
        return (
            self._screened.withColumn("motivo", explode(reasons))
            .where("motivo IS NOT NULL")
            .withColumn("cantidad", logged_quantity)
            .select(*SALES_EXCEPTIONS)
        )

    @cached_property
    def _screened(self) -> DataFrame:
        with_limits = lookup(
            self.prepared.where("raw IS NULL"), self.limits, "idproducto"
        )
        return with_limits.withColumns(
            {
                "odd_quantity": is_outside_limits("cantidad"),
                "odd_price": is_outside_limits("precio"),
            }
        )

    @cached_property
    def _flagged(self) -> DataFrame:
        is_outlier = col("odd_quantity") | col("odd_price") | col("logged_before")
        flag = when(is_outlier, OUTLIER).otherwise(NORMAL).cast("tinyint")
        return self._screened.withColumns(
            {"idempleado": employee_key(), "outlier": flag}
        )


@dataclass(frozen=True)
class LoadedSales:
    """The outputs written by a single sales load."""

    sales: DataFrame
    exceptions: DataFrame
    malformed: DataFrame
    limits: DataFrame


def append_sales(
    transaction: Transaction,
    feed: DataFrame,
    customers: DataFrame | None = None,
    whole_snapshot: bool = True,
    **working_columns: Column,
) -> None:
    """Write a feed's new sales, exception log entries and malformed rows.

    If ``customers`` is provided, sales with an unknown customer are quarantined as orphans.
    """
    batch = SalesBatch.stage(
        transaction, feed, customers, whole_snapshot=whole_snapshot
    )
    outputs = {
        SALES_TABLE: batch.sales().withColumns(working_columns),
        EXCEPTIONS: batch.exceptions(),
        MALFORMED: batch.malformed(),
    }
    if customers is not None:
        outputs[ORPHANS] = batch.orphans(transaction.warehouse)
    transaction.append_each(outputs)


def load_sales(
    warehouse: Warehouse,
    feed: DataFrame,
    batch_name: str,
    customers: DataFrame | None = None,
) -> LoadedSales:
    """Load a feed idempotently per batch name, so reruns do not duplicate sales with a null id."""
    label = f"sales/{batch_name}"
    warehouse.once(label, append_sales, feed, customers)
    tables = (SALES_TABLE, EXCEPTIONS, MALFORMED, OUTLIER_LIMITS)
    return LoadedSales(*[warehouse.written(table, label) for table in tables])


def get_outliers_with_status(exceptions: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the logged outliers with each sale's status: flagged, unflagged or not loaded."""
    unflagged = sales.where(col("outlier") != OUTLIER)
    status = (
        when(col("unflagged"), "unflagged")
        .when(col("loaded"), "flagged")
        .otherwise("not_loaded")
    )
    marked = mark_present(
        get_logged_outliers(exceptions), "idventa", loaded=sales, unflagged=unflagged
    )
    return marked.select(*exceptions.columns, status.alias("status"))

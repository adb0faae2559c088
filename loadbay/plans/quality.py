"""Data quality checks for the feeds, and the tables that record their results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    datediff,
    explode,
    inline,
    isnotnull,
    lit,
    when,
)

from loadbay.functions.logic import all_of
from loadbay.functions.text import strip_carriage_returns
from loadbay.operators import screens
from loadbay.operators.counts import union_all
from loadbay.operators.membership import mark_in_dimension, mark_present
from loadbay.operators.screens import Screen
from loadbay.plans.sequences import append_numbered
from loadbay.schemas import CUSTOMER_FEED_LENGTHS, SALES_FEED_LENGTHS
from loadbay.sources.scratch import materialize
from loadbay.sources.warehouse import Transaction, Warehouse

ERROR_EVENTS = "eventos_error"
AUDIT_DIMENSION = "dim_auditoria"
AUDITED_SALES = "venta_auditada"
AUDIT_KEY = "audit_key"

CHANNELS = (1, 2, 3)
MAX_DELIVERY_DAYS = 30
# Maps each table referenced by a sale to the foreign key columns.
FOREIGN_KEYS = {
    "cliente": ["idcliente"],
    "producto": ["idproducto"],
    "empleado": ["idsucursal", "idempleado"],
}


def delivery_days() -> Column:
    """Return the number of days between a sale and its delivery."""
    return datediff("fecha_entrega", "fecha")


def build_sales_screens() -> list[Screen]:
    """Build the sales feed's quality screens. Add new ones last: audit keys depend on the order."""
    quantity = col("cantidad")
    return [
        screens.null_screen("idventa_null", col("idventa")),
        screens.null_screen("idcliente_null", col("idcliente")),
        screens.value_screen("idcanal_value", col("idcanal"), CHANNELS),
        screens.pattern_screen("precio_pattern", col("precio"), r"[0-9]+(\.[0-9]+)?"),
        screens.pattern_screen(
            "cantidad_pattern",
            strip_carriage_returns(quantity),
            "[0-9]+",
            shown=quantity,
        ),
        screens.range_screen("entrega_range", delivery_days(), 0, MAX_DELIVERY_DAYS),
    ]


def check_feed_constraints(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Report violations of each declared not-null, key and length constraint in both feeds."""
    results_by_table = {
        "venta_novedades": screens.check_constraints(
            sales,
            ["idventa", "fecha", "fecha_entrega"],
            ["idventa"],
            SALES_FEED_LENGTHS,
        ),
        "cliente_novedades": screens.check_constraints(
            customers,
            ["id", "fecha_alta", "fecha_ultima_modificacion"],
            ["id"],
            CUSTOMER_FEED_LENGTHS,
        ),
    }
    return union_all(
        df.select(lit(table).alias("table_name"), "*")
        for table, df in results_by_table.items()
    )


def find_foreign_key_violations(
    feed: DataFrame, customers: DataFrame, products: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return one row per sale and missing customer, product or employee, scanning the feed once."""
    employee_lookup = employees.withColumnRenamed("codigoempleado", "idempleado")
    violations = [
        when(all_of(map(isnotnull, key)) & ~col(table), table)
        for table, key in FOREIGN_KEYS.items()
    ]
    return (
        feed.transform(mark_present, FOREIGN_KEYS["producto"], producto=products)
        .transform(mark_present, FOREIGN_KEYS["empleado"], empleado=employee_lookup)
        .transform(mark_in_dimension, FOREIGN_KEYS["cliente"], cliente=customers)
        .select(explode(array(*violations)).alias("missing_from"), *feed.columns)
        .where("missing_from IS NOT NULL")
    )


def with_screen_results(feed: DataFrame) -> DataFrame:
    """Add an ``audit_key`` and a ``failures`` array to each raw feed row."""
    checks = build_sales_screens()
    return feed.withColumns(
        {
            AUDIT_KEY: screens.audit_key(checks, "fecha_archivo"),
            "failures": array_compact(screens.evaluate_screens(checks)),
        }
    )


def log_failures(transaction: Transaction, results: DataFrame) -> None:
    """Append a numbered error event per failure in materialized ``with_screen_results`` output."""
    _append_events(
        transaction, results.select("fecha_archivo", "idventa", inline("failures"))
    )


def update_audit_counts(transaction: Transaction, facts: DataFrame) -> None:
    """Merge fact counts by ``audit_key`` and file date into the audit dimension."""
    new_counts = screens.build_audit_dimension(
        facts, build_sales_screens(), AUDIT_KEY, "fecha_archivo"
    )
    merged_counts = (
        transaction.warehouse.read(AUDIT_DIMENSION, dict(new_counts.dtypes))
        .unionByName(new_counts)
        .groupBy(*new_counts.drop("n_facts").columns)
        .agg(F.sum("n_facts").alias("n_facts"))
    )
    transaction.replace(AUDIT_DIMENSION, merged_counts)


def record_error_events(
    warehouse: Warehouse, feed: DataFrame, batch_name: str
) -> DataFrame:
    """Append and return a numbered event per row and failed screen. Idempotent per batch name."""
    events = screens.failures(feed, build_sales_screens(), ["fecha_archivo", "idventa"])
    label = f"errors/{batch_name}"
    # Materialize the events: sorting reads its input twice, and they are small relative to the feed.
    warehouse.once(
        label, lambda transaction: _append_events(transaction, materialize(events))
    )
    return warehouse.written(ERROR_EVENTS, label)


def extend_audit_dimension(
    warehouse: Warehouse, feed: DataFrame, batch_name: str
) -> DataFrame:
    """Append feed rows with their audit keys, once per batch name; return the audit dimension."""
    keyed_feed = with_screen_results(feed).drop("failures")

    def write_audited_sales(transaction: Transaction) -> None:
        update_audit_counts(transaction, transaction.append(AUDITED_SALES, keyed_feed))

    warehouse.once(f"audit/{batch_name}", write_audited_sales)
    return warehouse.read(AUDIT_DIMENSION)


def _append_events(transaction: Transaction, events: DataFrame) -> None:
    append_numbered(transaction, ERROR_EVENTS, events, "error_id", events.columns)

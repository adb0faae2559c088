"""Sales aggregates that loads maintain incrementally, without rescanning historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, trunc, year

from loadbay.functions.numbers import total
from loadbay.operators.counts import union_all
from loadbay.operators.sketches import (
    build_distinct_sketches,
    estimate_distinct,
    merge_sketches,
)
from loadbay.plans.sales import OUTLIER
from loadbay.schemas import REVENUE
from loadbay.sources.warehouse import Transaction, Warehouse

MONTHLY_SUMMARY = "venta_mensual"
CUSTOMER_SKETCHES = "clientes_por_sucursal"

_MONTH_AND_PRODUCT = ["mes", "idproducto"]
_BRANCH_AND_YEAR = ["idsucursal", "anio"]


def build_monthly_summary(transaction: Transaction, facts: DataFrame) -> None:
    """Write the sales count, units and revenue aggregated by month and product.

    Once the summary exists, every job that changes the facts updates it in the same transaction.
    """
    transaction.replace(
        MONTHLY_SUMMARY, _aggregate_deltas(_to_signed_deltas(facts, sign=1))
    )


def adjust_monthly_summary(
    transaction: Transaction, removed: DataFrame, added: DataFrame
) -> None:
    """Apply removed and added facts to the summary, if it exists.

    An update is represented by removing the old row and adding the new one.
    """
    if transaction.warehouse.has(MONTHLY_SUMMARY):
        summary = transaction.warehouse.read(MONTHLY_SUMMARY)
        summary_and_deltas = [
            summary,
            _to_signed_deltas(removed, sign=-1),
            _to_signed_deltas(added, sign=1),
        ]
        transaction.replace(
            MONTHLY_SUMMARY,
            _aggregate_deltas(union_all(summary_and_deltas)).where("n_sales > 0"),
        )


def compute_daily_totals(sales: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Compute daily control totals for reconciling two warehouse states."""
    measures = sales.selectExpr(
        "fecha", "outlier", "cantidad", "precio * cantidad AS revenue"
    )
    exception_reasons = exceptions.selectExpr("fecha", "motivo")
    return (
        measures.unionByName(exception_reasons, allowMissingColumns=True)
        .groupBy("fecha")
        .agg(
            count("outlier").alias("n_sales"),
            count_if(col("outlier") == OUTLIER).alias("n_outliers"),
            total("cantidad").alias("units"),
            total("revenue").cast(REVENUE).alias("revenue"),
            count("motivo").alias("n_exceptions"),
        )
    )


def add_to_customer_sketches(warehouse: Warehouse, sales: DataFrame) -> None:
    """Merge sales into the stored distinct-customer sketches for each branch and year."""
    sales_with_year = sales.withColumn("anio", year("fecha"))
    new_sketches = build_distinct_sketches(
        sales_with_year, _BRANCH_AND_YEAR, "idcliente"
    )
    with warehouse.transaction() as transaction:
        existing_sketches = warehouse.read(CUSTOMER_SKETCHES, dict(new_sketches.dtypes))
        transaction.replace(
            CUSTOMER_SKETCHES,
            merge_sketches(existing_sketches, new_sketches, _BRANCH_AND_YEAR),
        )


def estimate_distinct_customers(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct customers from the sketches by branch, by year, by both and overall."""
    sketches = warehouse.read(CUSTOMER_SKETCHES)
    return estimate_distinct(sketches, _BRANCH_AND_YEAR, "approx_customers")


def _to_signed_deltas(facts: DataFrame, sign: int) -> DataFrame:
    units = col("cantidad").cast("bigint") * sign
    return facts.select(
        trunc("fecha", "month").alias("mes"),
        "idproducto",
        lit(sign).alias("n_sales"),
        units.alias("units"),
        (col("precio") * units).alias("revenue"),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*_MONTH_AND_PRODUCT).agg(
        total("n_sales").alias("n_sales"),
        total("units").alias("units"),
        total("revenue").cast(REVENUE).alias("revenue"),
    )

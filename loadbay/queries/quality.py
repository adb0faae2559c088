"""Data quality queries: constraints, validation rules, load gaps and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from loadbay.operators import outliers, volume
from loadbay.operators.screens import build_scorecard
from loadbay.plans import quality
from loadbay.plans.customers import get_known_customer_ids
from loadbay.queries.trial import BATCH_ID, create_sandbox_warehouse
from loadbay.sources.tables import read_table, read_tables


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each not-null, unique key and length constraint in both feeds."""
    feeds = read_tables(spark, data_dir, "venta_novedades", "cliente_novedades")
    return quality.check_feed_constraints(*feeds)


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed sales that reference an unknown customer, product or employee."""
    sales_feed, customer_master, customer_feed, products, employees = read_tables(
        spark,
        data_dir,
        "venta_novedades",
        "cliente",
        "cliente_novedades",
        "producto",
        "empleado",
    )
    sales = sales_feed.select(
        "idventa", "fecha", "idcliente", "idproducto", "idsucursal", "idempleado"
    )
    customer_ids = get_known_customer_ids(customer_master, customer_feed)
    return quality.find_foreign_key_violations(sales, customer_ids, products, employees)


def error_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one error event, with a sequential key, per feed sale and failed quality screen.

    The screens require a sale id, a customer, a known channel, a plain numeric price and quantity,
    and delivery within 30 days.
    """
    feed = read_table(spark, data_dir, "venta_novedades")
    return quality.record_error_events(
        create_sandbox_warehouse(spark, data_dir), feed, BATCH_ID
    )


def audit_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit dimension, with one row per delivery and set of failed quality screens.

    Every stored sale carries its audit key, so reports can filter or group sales by load quality.
    """
    feed = read_table(spark, data_dir, "venta_novedades")
    return quality.extend_audit_dimension(
        create_sandbox_warehouse(spark, data_dir), feed, BATCH_ID
    )


def branch_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failing row count and most often failed quality screen per branch and month."""
    feed = read_table(spark, data_dir, "venta_novedades")
    feed_with_month = feed.withColumn("mes", trunc("fecha", "month"))
    return build_scorecard(
        feed_with_month, quality.build_sales_screens(), ["mes", "idsucursal"]
    )


def missing_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's date gaps in the warehouse, with the feed row count for each gap."""
    sales, feed = read_tables(spark, data_dir, "venta", "venta_novedades")
    return volume.find_missing_days(sales, feed, "idsucursal", "fecha")


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's loaded row count with the same weekday in the previous eight weeks."""
    return volume.detect_weekday_anomalies(
        read_table(spark, data_dir, "venta"), "fecha"
    )


def product_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and population standard deviation of price and quantity per product."""
    sales = read_table(spark, data_dir, "venta")
    return outliers.group_mean_stddev(sales, "idproducto", ["precio", "cantidad"])


def quartile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers per product and year using the interquartile range (IQR).

    A single extreme price widens the sigma rule's bounds and masks other outliers, whereas
    quartiles are robust to it.
    """
    sales = read_table(spark, data_dir, "venta").selectExpr(
        "idventa", "fecha", "idproducto", "precio", "outlier", "year(fecha) AS anio"
    )
    return outliers.find_iqr_outliers(sales, ["idproducto", "anio"], "precio").drop(
        "anio"
    )


def iterative_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantity statistics per product after three-sigma clipping has converged.

    Each iteration removes outliers that were masked by larger ones.
    """
    sales = read_table(spark, data_dir, "venta")
    return outliers.iterative_sigma_clip(sales, "idproducto", "cantidad")

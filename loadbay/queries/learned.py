"""Queries that train models on historical rows and apply them to later ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadbay.models import localities, outliers, prices
from loadbay.models.feeds import validate_feeds
from loadbay.models.volume import forecast_daily_rows
from loadbay.operators.capture import extract_between
from loadbay.operators.joins import lookup
from loadbay.plans.localities import UNRESOLVED
from loadbay.queries.trial import create_sandbox_warehouse
from loadbay.sources.tables import read_table, read_tables


def learned_price_imputation(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 4, 1)
) -> DataFrame:
    """Return trusted prices on or after ``cutoff`` with estimates learned from earlier sales.

    The model tracks each product's price over time and by channel, so it imputes missing prices
    much more accurately than the current list price.
    """
    warehouse = create_sandbox_warehouse(spark, data_dir)
    sales, products = read_tables(spark, data_dir, "venta", "producto")
    prices.train(warehouse, sales, products, before=cutoff)
    holdout_sales = prices.filter_trusted_prices(sales.where(col("fecha") >= cutoff))
    model_input = holdout_sales.select(
        "idventa", "fecha", "idcanal", "idproducto", "precio"
    )
    return prices.estimate_prices(warehouse, model_input, products)


def learned_locality_imputation(
    spark: SparkSession, data_dir: str, cutoff: date = date(2019, 1, 1)
) -> DataFrame:
    """Predict locality from coordinates for unresolved customers and any added since ``cutoff``."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    customers = localities.filter_with_coordinates(
        read_table(spark, data_dir, "cliente")
    )
    is_training_row = (col("idlocalidad") != UNRESOLVED) & (col("fecha_alta") < cutoff)
    localities.train(warehouse, customers.where(is_training_row))
    predictions = localities.estimate_localities(
        warehouse, customers.where(~is_training_row)
    )
    return predictions.select("idcliente", "idlocalidad", "idlocalidad_estimada")


def learned_daily_volume(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2020, 12, 1),
    last: date = date(2020, 12, 31),
) -> DataFrame:
    """Compare the feed's daily row counts in a date range with a forecast from earlier data.

    A large deviation from the forecast suggests an incomplete or duplicate delivery.
    """
    feed = read_table(spark, data_dir, "venta_novedades")
    actual_counts = extract_between(feed, "fecha", first, last).groupBy("fecha").count()
    comparison = lookup(
        forecast_daily_rows(feed, "fecha", first, last), actual_counts, "fecha"
    )
    return comparison.selectExpr(
        "fecha", "coalesce(count, 0) AS n_rows", "expected_rows"
    )


def learned_outlier_score(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 1, 1)
) -> DataFrame:
    """Score sales on or after ``cutoff`` with a model trained on earlier outlier flags.

    Each sale is scored independently, so this also works on batches too small for the sigma rule.
    """
    warehouse = create_sandbox_warehouse(spark, data_dir)
    sales, products = read_tables(spark, data_dir, "venta", "producto")
    sales = sales.select(
        "idventa", "fecha", "idproducto", "precio", "cantidad", "outlier"
    )
    outliers.train(warehouse, sales.where(col("fecha") < cutoff), products)
    return outliers.score(warehouse, sales.where(col("fecha") >= cutoff), products)


def learned_quality_screens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer quality screens from loaded sales and customers and report each feed's failure rates.

    ``alert`` marks screens that a feed fails markedly more often than the loaded data. Columns
    with no applicable screen are listed with ``screen`` set to 'none' and a reason.
    """
    warehouse = create_sandbox_warehouse(
        spark, data_dir, "venta", "cliente", "aux_localidad"
    )
    feeds = read_tables(spark, data_dir, "venta_novedades", "cliente_novedades")
    return validate_feeds(warehouse, *feeds)

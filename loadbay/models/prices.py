"""Estimate a product's historical price on a given date, which the current list price overstates.

Log price is modelled as a product level, plus the product's quarterly growth, plus a channel
effect. All products share a trend measured against the list prices. A product's level is the median
of its own sales, with its list price as one extra observation. Rare and unseen products therefore
fall back on the catalogue, while actual sales outweigh an incorrect list price. Using medians and
down-weighting large residuals limits the influence of prices that earlier loads imputed or failed
to flag, without dropping any sale.

In the fit, ``t`` is the time in quarters from the end of training, ``y`` is the log price, and
``e`` is the current residual of ``y``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
    percentile,
    rint,
    zeroifnull,
)

from loadbay.concurrency import run_concurrently
from loadbay.operators.joins import lookup
from loadbay.plans.sales import NORMAL, get_list_prices
from loadbay.sources.scratch import materialize
from loadbay.sources.tables import small_table
from loadbay.sources.warehouse import Warehouse

TREND = "modelo_precio"
PRODUCT_TERMS = "modelo_precio_producto"
CHANNEL_TERMS = "modelo_precio_canal"

# Ridge penalties, in observations, on the channel effect and the per-product level and growth.
CHANNEL_PENALTY = 10
LEVEL_PENALTY = 2
GROWTH_PENALTY = 20
# Log-price residual at which an observation gets half weight in the per-product fit.
HALF_WEIGHT_RESIDUAL = 0.15
# Bin width for log prices, so that a median holds at most 35,000 distinct values.
PRICE_STEP = 0.001


def filter_trusted_prices(sales: DataFrame) -> DataFrame:
    """Return the sales usable for training: non-outliers with a positive price and a product ID."""
    return sales.where(f"outlier = {NORMAL} AND precio > 0 AND idproducto IS NOT NULL")


def train(
    warehouse: Warehouse, sales: DataFrame, products: DataFrame, before: date
) -> None:
    """Fit the model on sales before the cutoff date and store it. Sales are scanned only once."""
    price_bin = rint(ln("precio") / PRICE_STEP).alias("step")
    medians = (
        filter_trusted_prices(sales.where(col("fecha") < before))
        .groupBy("idproducto", "idcanal", _quarters_since(before).alias("t"), price_bin)
        .count()
        .groupBy("idproducto", "idcanal", "t")
        .agg(
            (percentile("step", 0.5, col("count")) * PRICE_STEP).alias("y"),
            F.sum("count").alias("n_sales"),
        )
    )
    observations = materialize(
        lookup(medians, _log_list_prices(products), "idproducto")
    )
    y = col("y")
    quarterly_medians = observations.groupBy("t").agg(
        _weighted_median(y - col("listed")).alias("ratio"),
        _weighted_median(y).alias("typical"),
    )
    trend = quarterly_medians.selectExpr(
        "coalesce(regr_intercept(ratio, t), avg(ratio), 0) AS offset",
        "coalesce(regr_slope(ratio, t), 0) AS growth",
        "coalesce(max_by(typical, t), 0) AS fallback",
    ).first()

    detrended = observations.withColumn("y", y - col("t") * trend.growth)
    list_price_priors = _log_list_prices(products).select(
        "idproducto", col("listed") + trend.offset, lit(1)
    )
    weighted_prices = detrended.select("idproducto", "y", "n_sales").union(
        list_price_priors
    )
    base_levels = weighted_prices.groupBy("idproducto").agg(
        _weighted_median(y, col("n_sales")).alias("anchor")
    )
    residuals = lookup(detrended, base_levels, "idproducto").withColumn(
        "e", expr("y - anchor")
    )
    effect = _weighted_median(col("e")) * count("*") / (count("*") + CHANNEL_PENALTY)
    channel_effects = residuals.groupBy("idcanal").agg(effect.alias("effect"))
    trend_params = small_table(warehouse.spark, [{"origin": before, **trend.asDict()}])
    with warehouse.transaction() as transaction:
        stored_effects, _ = run_concurrently(
            warehouse.spark,
            lambda: transaction.replace(CHANNEL_TERMS, channel_effects),
            lambda: transaction.replace(TREND, trend_params),
        )
        adjusted_residual = col("e") - zeroifnull("effect")
        product_residuals = lookup(residuals, stored_effects, "idcanal").withColumn(
            "e", adjusted_residual
        )
        transaction.replace(PRODUCT_TERMS, _fit_product_terms(product_residuals))


def estimate_prices(
    warehouse: Warehouse, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a strictly positive ``precio_estimado`` from each sale's date, channel and product."""
    trend = warehouse.read(TREND).first()
    enriched_sales = lookup(sales, warehouse.read(PRODUCT_TERMS), "idproducto")
    enriched_sales = lookup(enriched_sales, _log_list_prices(products), "idproducto")
    enriched_sales = lookup(enriched_sales, warehouse.read(CHANNEL_TERMS), "idcanal")
    level = coalesce("level", col("listed") + trend.offset, lit(trend.fallback))
    growth = (zeroifnull("own_growth") + trend.growth) * _quarters_since(trend.origin)
    price = exp(level + growth + zeroifnull("effect"))
    clamped_price = least(greatest(price, lit(1e-3)), lit(1e12))
    return enriched_sales.select(*sales.columns, clamped_price.alias("precio_estimado"))


def _fit_product_terms(residuals: DataFrame) -> DataFrame:
    """Fit a weighted ridge regression of residuals on time for each product."""
    time, residual = col("t"), col("e")
    weight = 1 / (1 + F.pow(residual / HALF_WEIGHT_RESIDUAL, 2))
    sums = residuals.groupBy("idproducto", "anchor").agg(
        (F.sum(weight) + LEVEL_PENALTY).alias("n"),
        F.sum(weight * time).alias("t"),
        (F.sum(weight * time * time) + GROWTH_PENALTY).alias("tt"),
        F.sum(weight * residual).alias("e"),
        F.sum(weight * time * residual).alias("te"),
    )
    return sums.selectExpr(
        "idproducto",
        "anchor + (tt * e - t * te) / (n * tt - t * t) AS level",
        "(n * te - t * e) / (n * tt - t * t) AS own_growth",
    )


def _quarters_since(origin: date) -> Column:
    origin_quarter = origin.year * 4 + (origin.month + 2) // 3
    return expr(f"double(year(fecha) * 4 + quarter(fecha) - {origin_quarter})")


def _log_list_prices(products: DataFrame) -> DataFrame:
    list_prices = get_list_prices(products.where("precio > 0"), "listed")
    return list_prices.withColumn("listed", ln("listed"))


def _weighted_median(log_price: Column, frequency: Column | int = 1) -> Column:
    return percentile(rint(log_price / PRICE_STEP), 0.5, frequency) * PRICE_STEP

"""Score individual sales by their similarity to the outliers flagged in earlier loads.

The sigma rule needs at least eleven sales of a product in one batch to flag an outlier. This model
stores each product's baseline price and quantity, and a logistic regression on a sale's deviation
from them, so it can score a sale independently of its batch.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    ln,
    zeroifnull,
)

from loadbay.operators.joins import lookup
from loadbay.plans.sales import NORMAL, OUTLIER, get_list_prices
from loadbay.sources.scratch import materialize
from loadbay.sources.tables import small_table
from loadbay.sources.warehouse import Warehouse

PARAMETERS = "modelo_outlier"
PRODUCT_BASELINES = "modelo_outlier_producto"

# Prior weight, in sales, for smoothing a product's baseline quantity towards the global mean.
PRIOR_SALES = 3
FEATURES = {
    "negative": "IF(precio < 0 OR cantidad < 0, 1, 0)",
    "dearer": "least(3, greatest(0, ln(precio / usual_price)))",
    "cheaper": "least(3, greatest(0, -ln(greatest(precio, 0.001) / usual_price)))",
    "larger": "least(4, greatest(0, ln(cantidad / usual_quantity)))",
}


def train(warehouse: Warehouse, sales: DataFrame, products: DataFrame) -> None:
    """Train the model on the ``outlier`` flags of loaded sales and store it."""
    normal_sales = sales.where(f"outlier = {NORMAL} AND precio > 0 AND cantidad > 0")
    product_stats = normal_sales.groupBy("idproducto").agg(
        exp(avg(ln("precio"))).alias("mean_price"),
        F.sum("cantidad").alias("units"),
        count("*").alias("n_sales"),
    )
    label = (col("outlier") == OUTLIER).cast("double").alias("label")
    rounded_features = [
        F.round(feature, 1).alias(name) for name, feature in _features().items()
    ]
    with warehouse.transaction() as transaction:
        baselines = transaction.replace(PRODUCT_BASELINES, product_stats)
        mean_quantity = baselines.selectExpr(
            "coalesce(sum(units) / sum(n_sales), 1)"
        ).first()[0]
        # Grouping by rounded features reduces any number of sales to a small weighted training set.
        enriched_sales = _with_baselines(sales, baselines, products, mean_quantity)
        training_data = materialize(
            enriched_sales.groupBy(label, *rounded_features).count()
        )
        parameters = {"mean_quantity": mean_quantity, **_fit(training_data)}
        transaction.replace(PARAMETERS, small_table(warehouse.spark, [parameters]))


def score(warehouse: Warehouse, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``score``, the estimated probability that a load would flag the sale as an outlier."""
    model = warehouse.read(PARAMETERS).first()
    enriched_sales = _with_baselines(
        sales, warehouse.read(PRODUCT_BASELINES), products, model.mean_quantity
    )
    log_odds = (
        sum(feature * model[name] for name, feature in _features().items())
        + model.intercept
    )
    return enriched_sales.select(
        *sales.columns, (1 / (1 + exp(-log_odds))).alias("score")
    )


def _features() -> dict[str, Column]:
    return {name: expr(formula).cast("double") for name, formula in FEATURES.items()}


def _with_baselines(
    sales: DataFrame, baselines: DataFrame, products: DataFrame, mean_quantity: float
) -> DataFrame:
    list_prices = get_list_prices(products.where("precio > 0"), "list_price")
    product_lookup = materialize(baselines.join(list_prices, "idproducto", "full"))
    smoothed_units = zeroifnull("units") + PRIOR_SALES * mean_quantity
    return lookup(sales, product_lookup, "idproducto").select(
        *sales.columns,
        coalesce("mean_price", "list_price").alias("usual_price"),
        (smoothed_units / (zeroifnull("n_sales") + PRIOR_SALES)).alias(
            "usual_quantity"
        ),
    )


def _fit(training_data: DataFrame) -> dict[str, float]:
    """Return the fitted intercept and coefficients, or all zeros if either class is missing."""
    if training_data.select("label").distinct().count() < 2:
        return dict.fromkeys(["intercept", *FEATURES], 0.0)
    assembled = training_data.withColumn("features", array_to_vector(array(*FEATURES)))
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(
        assembled
    )
    return {
        "intercept": model.intercept,
        **dict(zip(FEATURES, map(float, model.coefficients))),
    }

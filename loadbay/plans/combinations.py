"""Jobs over the customer, product and employee cross join, which is too large to materialize."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, date_add, lit

from loadbay.functions.randomness import rounded_uniform
from loadbay.operators.joins import lookup
from loadbay.operators.membership import loaded_rows, mark_in_dimension
from loadbay.operators.sampling import COMBINATION, sample_combinations
from loadbay.plans.sales import employee_key

# Inclusive (min, max) bounds of each randomly generated column.
DELIVERY_DAYS = (0, 5)
CHANNEL = (1, 3)
QUANTITY = (1, 3)


def generate_random_sales(
    customers: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    sale_date: date,
    fraction: float,
    seed: int,
    limit: int | None = None,
) -> DataFrame:
    """Generate sales for sampled combinations, with random delivery date, channel and quantity."""
    dims = [
        products.select("idproducto", "precio"),
        employees.select("idsucursal", "codigoempleado"),
    ]
    sampled = sample_combinations(
        customers.select("idcliente"), "idcliente", dims, fraction, seed
    )
    if limit is not None:
        sampled = sampled.orderBy(COMBINATION).limit(limit)
    delivery_days = rounded_uniform(f"{seed}/delivery", COMBINATION, *DELIVERY_DAYS)
    return sampled.select(
        lit(sale_date).alias("fecha"),
        date_add(lit(sale_date), delivery_days).alias("fecha_entrega"),
        rounded_uniform(f"{seed}/channel", COMBINATION, *CHANNEL).alias("idcanal"),
        "idcliente",
        "idsucursal",
        col("codigoempleado").alias("idempleado"),
        "idproducto",
        "precio",
        rounded_uniform(f"{seed}/quantity", COMBINATION, *QUANTITY).alias("cantidad"),
    )


def compute_coverage(
    customers: DataFrame, products: DataFrame, employees: DataFrame, sales: DataFrame
) -> DataFrame:
    """Count possible customer-employee pairs, and those with sales, per branch and product.

    The number of possible pairs is computed by multiplying counts, without enumerating them.
    """
    branch_employees = (
        employees.select("idsucursal", "codigoempleado").dropna().distinct()
    )
    n_possible = count("*") * customers.count()
    branches = branch_employees.groupBy("idsucursal").agg(
        n_possible.alias("n_possible")
    )
    keyed_employees = branch_employees.withColumn(
        "idempleado", employee_key(code="codigoempleado")
    )
    matched_sales = loaded_rows(sales, keyed_employees, ["idsucursal", "idempleado"])
    sold_counts = (
        mark_in_dimension(matched_sales, "idcliente", known=customers)
        .where("known")
        .groupBy("idsucursal", "idproducto")
        .agg(count_distinct("idcliente", "idempleado").alias("n_sold"))
    )
    # The cross join is safe: both sides are lookup tables that do not grow with sales volume.
    report = products.select("idproducto").distinct().crossJoin(branches)
    return lookup(report, sold_counts, ["idsucursal", "idproducto"]).selectExpr(
        "idsucursal", "idproducto", "n_possible", "coalesce(n_sold, 0) AS n_sold"
    )

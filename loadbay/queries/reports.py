"""Common sales reporting queries: counts, lookups, sorting and sampling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from loadbay.functions.dates import in_year
from loadbay.operators.ordering import number_slices, sort_into_slices, top_rows
from loadbay.operators.sampling import bernoulli_sample
from loadbay.plans import combinations
from loadbay.queries.trial import create_sandbox_warehouse
from loadbay.schemas import SALES_FACTS
from loadbay.sources.tables import read_table, read_tables


def count_sales_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded sales per day."""
    return (
        read_table(spark, data_dir, "venta")
        .groupBy("fecha")
        .agg(expr("count(*) AS n_sales"))
    )


def sales_of_year(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Return the sales fact rows for one calendar year."""
    sales = read_table(spark, data_dir, "venta")
    return sales.where(in_year(col("fecha"), year)).select(*SALES_FACTS)


def lookup_sale(spark: SparkSession, data_dir: str, sale: int = 25) -> DataFrame:
    """Return the rows with the given sale id."""
    return read_table(spark, data_dir, "venta").where(col("idventa") == sale)


def preview_sales(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return up to ``count`` arbitrary fact rows for spot-checking a load."""
    return read_table(spark, data_dir, "venta").select(*SALES_FACTS).limit(count)


def top_customer_ids(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the staged customers with the highest ids, which are the most recently created."""
    staged = read_table(spark, data_dir, "cliente_novedades").select(
        "linea", "id", "nombre_y_apellido", "provincia", "localidad", "fecha_alta"
    )
    return top_rows(staged, [desc("id"), desc("linea")], count, "place")


def sort_feed_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full sales feed in descending date order and return row numbers and sort keys."""
    sort_columns = ["fecha", "idventa", "fecha_archivo"]
    feed = read_table(spark, data_dir, "venta_novedades")
    sorted_feed = sort_into_slices(feed, [desc(name) for name in sort_columns])
    with create_sandbox_warehouse(spark, data_dir).transaction() as transaction:
        stored = transaction.replace("venta_ordenada", sorted_feed)
    return number_slices(stored, "row_no").select("row_no", *sort_columns)


def bernoulli_sample_sales(
    spark: SparkSession, data_dir: str, rate: float = 0.003, seed: int = 42
) -> DataFrame:
    """Return a reproducible Bernoulli sample of the loaded sales."""
    return bernoulli_sample(read_table(spark, data_dir, "venta"), rate, seed)


def sample_combinations(
    spark: SparkSession,
    data_dir: str,
    rate: float = 0.0000007,
    seed: int = 42,
    day: date = date(2021, 1, 1),
) -> DataFrame:
    """Generate a day of sales by sampling all customer, product and employee combinations."""
    tables = read_tables(spark, data_dir, "cliente", "producto", "empleado")
    return combinations.generate_random_sales(*tables, day, rate, seed)


def combination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the possible and observed customer-employee pairs per branch and product."""
    tables = read_tables(spark, data_dir, "cliente", "producto", "empleado", "venta")
    return combinations.compute_coverage(*tables)

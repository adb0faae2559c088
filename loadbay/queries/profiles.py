"""Exact and approximate data profiling of the warehouse and its feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadbay.operators import dependencies, keys, profiling, sketches
from loadbay.operators.counts import union_all
from loadbay.plans import summaries
from loadbay.plans.quality import delivery_days
from loadbay.plans.sales import filter_new_sales
from loadbay.queries.trial import create_sandbox_warehouse
from loadbay.schemas import TABLES
from loadbay.sources.tables import read_table, read_tables, small_table

PROPOSED_KEYS = {
    "venta": [
        ["idventa"],
        ["fecha", "idcliente", "idproducto"],
        ["fecha", "idcliente", "idempleado", "idproducto"],
    ],
    "cliente": [
        ["idcliente"],
        ["telefono"],
        ["nombre_y_apellido", "domicilio"],
        ["nombre_y_apellido", "domicilio", "fecha_alta"],
    ],
    "empleado": [["codigoempleado"], ["idsucursal", "codigoempleado"]],
}
PARENT_KEYS = [
    ("cliente", "idcliente"),
    ("producto", "idproducto"),
    ("empleado", "idsucursal"),
    ("empleado", "codigoempleado"),
    ("localidad", "idlocalidad"),
]
IDENTIFYING_COLUMNS = [
    "idcliente",
    "nombre_y_apellido",
    "domicilio",
    "telefono",
    "edad",
    "idlocalidad",
    "latitud",
    "longitud",
    "fecha_alta",
]


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null and distinct counts, range, mean and exact percentiles of numeric columns."""
    sales, customers = read_tables(spark, data_dir, "venta", "cliente")
    return profiling.profile_columns(
        {
            "venta": sales.select("precio", "cantidad", "idcanal"),
            "cliente": customers.select("latitud", "longitud", "marca_baja"),
        }
    )


def profile_text_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns in the feeds' raw text columns.

    Runs of digits are masked as ``9`` and runs of letters as ``A`` to expose unexpected formats.
    """
    sales, customers = read_tables(
        spark, data_dir, "venta_novedades", "cliente_novedades"
    )
    return profiling.text_patterns(sales, ["precio", "cantidad"]).unionByName(
        profiling.text_patterns(customers, ["telefono", "edad", "x", "y"])
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies in the sales feed and flag unusually common or rare values."""
    columns = ["idcanal", "idsucursal", "idproducto", "idcliente", "cantidad"]
    return profiling.profile_value_frequencies(
        read_table(spark, data_dir, "venta_novedades"), columns
    )


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between incoming and loaded sales.

    ``distance`` ranges from 0 for identical distributions to 1 for disjoint ones.
    """
    feed, sales = (
        df.withColumn("dias_entrega", delivery_days())
        for df in read_tables(spark, data_dir, "venta_novedades", "venta")
    )
    features = ["idcanal", "idsucursal", "idproducto", "idcliente", "dias_entrega"]
    return profiling.measure_drift(sales, filter_new_sales(feed, sales), features)


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate key is unique and non-null."""
    return union_all(
        keys.evaluate_candidate_keys(
            read_table(spark, data_dir, table), column_sets
        ).select(lit(table).alias("table_name"), "*")
        for table, column_sets in PROPOSED_KEYS.items()
    )


def foreign_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the containment of each sales feed ID column in each candidate parent key."""
    feed = read_table(spark, data_dir, "venta_novedades")
    child_keys = feed.select(
        "idcanal", "idcliente", "idsucursal", "idempleado", "idproducto"
    )
    parent_keys = {
        f"{table}.{column}": read_table(spark, data_dir, table).select(column)
        for table, column in PARENT_KEYS
    }
    return dependencies.find_foreign_key_candidates(child_keys, parent_keys)


def functional_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact and approximate functional dependencies between sales columns.

    A small ``rows_to_remove`` usually indicates a real dependency violated by a few bad rows.
    """
    columns = [
        "idventa",
        "fecha",
        "idcliente",
        "idsucursal",
        "idempleado",
        "idproducto",
    ]
    return dependencies.find_functional_dependencies(
        read_table(spark, data_dir, "venta"), columns
    )


def discover_minimal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all minimal column combinations that uniquely identify a customer."""
    minimal_keys = keys.find_minimal_keys(
        read_table(spark, data_dir, "cliente"), IDENTIFYING_COLUMNS
    )
    rows = [
        {"column_set": ",".join(key), "n_columns": len(key)} for key in minimal_keys
    ]
    return small_table(spark, rows, {"column_set": "string", "n_columns": "int"})


def approx_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and percentiles of sales columns using single-pass sketches."""
    columns = ["idventa", "idcliente", "idempleado", "idproducto", "precio", "cantidad"]
    return sketches.approx_profile(read_table(spark, data_dir, "venta"), columns)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that make up at least 1% of a sales feed column, with estimated counts."""
    columns = ["idventa", "idcliente", "idproducto", "precio", "cantidad"]
    return sketches.find_frequent_values(
        read_table(spark, data_dir, "venta_novedades"), columns
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers by branch and year from sketches updated with the feed."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    sales, feed = read_tables(spark, data_dir, "venta", "venta_novedades")
    summaries.add_to_customer_sketches(warehouse, sales)
    summaries.add_to_customer_sketches(warehouse, filter_new_sales(feed, sales))
    return summaries.estimate_distinct_customers(warehouse)


def approx_foreign_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely foreign key relationships between ID columns across the warehouse."""
    ids_by_table = {
        table: read_table(spark, data_dir, table).select(
            *[column for column, dtype in TABLES[table].items() if dtype == "bigint"]
        )
        for table in (
            "venta",
            "aux_venta",
            "cliente",
            "producto",
            "empleado",
            "localidad",
        )
    }
    return sketches.approx_containment(ids_by_table)

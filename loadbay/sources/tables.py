"""Parquet tables with declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadbay.errors import SchemaMismatchError
from loadbay.schemas import TABLES


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema, avoiding schema inference."""
    return read_paths(spark, TABLES[table], [table_path(data_dir, table)])


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the customer and sales feeds with inferred schemas, so that a load can validate them.

    With a declared schema, a column dropped upstream would silently read as null.
    """
    return (
        spark.read.parquet(table_path(data_dir, "cliente_novedades")),
        spark.read.parquet(table_path(data_dir, "venta_novedades")),
    )


def read_paths(
    spark: SparkSession, schema: Mapping[str, str], paths: Sequence[str]
) -> DataFrame:
    """Read zero or more Parquet files or directories with the given schema."""
    if not paths:
        return empty_table(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(*paths)


def empty_table(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


def require_columns(df: DataFrame, schema: Mapping[str, str], table: str) -> None:
    """Raise ``SchemaMismatchError`` if a declared column is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in schema.items()
        if actual_types.get(column) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")


def small_table(
    spark: SparkSession,
    records: Sequence[Mapping],
    schema: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, such as model parameters."""
    if not records:
        return empty_table(spark, schema)
    arrow_table = pa.Table.from_pylist(list(records))
    return spark.createDataFrame(
        arrow_table, to_ddl(schema) if schema else None
    ).coalesce(1)

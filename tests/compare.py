"""Helpers for comparing Spark results with DuckDB results or inline expected rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


@dataclass(frozen=True)
class Result:
    """The collected rows of a DataFrame, and their Spark types."""

    table: pa.Table
    types: dict[str, str]

    @classmethod
    def of(cls, df: DataFrame | Result) -> Result:
        return df if isinstance(df, Result) else cls(df.toArrow(), dict(df.dtypes))

    def select(self, *columns: str) -> Result:
        return Result(
            self.table.select(columns), {name: self.types[name] for name in columns}
        )

    def drop(self, column: str) -> Result:
        return self.select(*[name for name in self.types if name != column])

    def rows(self) -> list[tuple]:
        return list(zip(*(column.to_pylist() for column in self.table.columns)))

    def values(self, column: str) -> list:
        return self.table[column].to_pylist()


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def collect_sorted_rows(df: DataFrame | Result) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sort_rows(Result.of(df).rows())


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows with nulls first, using floating-point values only to break ties."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(actual: DataFrame | Result, expected: Iterable[Iterable]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing for float rounding."""
    actual_rows = Result.of(actual).rows()
    expected_rows = list(map(tuple, expected))
    if Counter(actual_rows) == Counter(expected_rows):
        return
    for got, want in zip(sort_rows(actual_rows), sort_rows(expected_rows)):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame | Result, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    result = Result.of(actual)
    relation = connection.sql(sql)
    types = [
        SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in relation.types
    ]
    actual_schema = list(result.types.items())
    expected_schema = list(zip(relation.columns, types))
    assert (
        actual_schema == expected_schema
    ), f"got columns {actual_schema}, expected {expected_schema}"
    assert_rows(result, relation.fetchall())


def _values_match(got, want) -> bool:
    if isinstance(got, float) and want is not None:
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want

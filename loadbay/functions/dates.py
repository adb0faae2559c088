"""Date and timestamp expressions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, lit

# Use TIMESTAMP_NTZ so that a DST transition at midnight cannot shorten a month.
_WHOLE_MONTHS_SQL = "int(timestampdiff(MONTH, CAST({start} AS TIMESTAMP_NTZ), CAST({end} AS TIMESTAMP_NTZ)))"


def in_year(date_col: Column, year: int) -> Column:
    """Check whether a date is in a year, using a range predicate so Parquet can skip row groups."""
    return date_col.between(date(year, 1, 1), date(year, 12, 31))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def tenure_months(column: str, as_of: date) -> Column:
    """Count complete months from a date column to ``as_of``: 31 January to 28 February is 0."""
    return expr(
        _WHOLE_MONTHS_SQL.format(start=f"`{column}`", end=f"DATE '{as_of.isoformat()}'")
    )


def register_tenure_months(spark: SparkSession) -> None:
    """Register the SQL function ``tenure_months(since [, as_of])``; ``as_of`` defaults to today."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION"
        " tenure_months(since DATE, as_of DATE DEFAULT current_date()) RETURNS INT"
        f" RETURN {_WHOLE_MONTHS_SQL.format(start='since', end='as_of')}"
    )

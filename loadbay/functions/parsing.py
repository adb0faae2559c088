"""Strict string parsers. Each returns null for malformed or out-of-range input.

Spark's casts also accept padding, exponents and partial dates, which would let corrupt values
through, so the input is validated against a regex first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, trim, when

INTEGER = "[+-]?[0-9]+"
PLAIN_DECIMAL = INTEGER + r"(\.[0-9]+)?"
ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the whole string; ``$`` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer consisting of an optional sign and ASCII digits."""
    return when(full_match(text, INTEGER), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a decimal with no exponent or thousands separators; ties round away from 0."""
    return when(full_match(text, PLAIN_DECIMAL), text.try_cast(data_type))


def parse_decimal_comma(text: Column | str, data_type: str) -> Column:
    """Read a number with a decimal comma or point, ignoring the spaces around it."""
    return parse_decimal(replace(trim(text), lit(","), lit(".")), data_type)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return when(full_match(text, ISO_DATE), text.try_cast("date"))

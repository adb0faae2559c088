"""Numeric expressions: buckets, composite keys and totals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_add, try_multiply, when, zeroifnull


def bucketize(
    value: Column, upper_bounds: Mapping[float, str], overflow_label: str
) -> Column:
    """Return the label of the lowest matching inclusive upper bound, or null for null input."""
    label = when(value > max(upper_bounds), overflow_label)
    for bound in sorted(upper_bounds):
        label = label.when(value <= bound, upper_bounds[bound])
    return label


def composite_key(high: Column, low: Column, radix: int) -> Column:
    """Compute ``high * radix + low`` in 64 bits; null if a part is null or the key overflows."""
    return try_add(try_multiply(high.cast("bigint"), lit(radix)), low)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return zeroifnull(F.sum(value))

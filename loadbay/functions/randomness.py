"""Row hashes and deterministic random values that depend only on a seed and the row.

``rand()`` depends on row order and partitioning, so a task retried after an executor is lost can
produce different values. Hashing the row avoids this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, shiftrightunsigned, xxhash64

_DOUBLE_BITS = 53


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash. Spark's hash skips nulls, so null flags are hashed too."""
    return xxhash64(*columns, *[isnull(name) for name in columns])


def uniform(seed: int | str, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1). Draws with different seeds are independent."""
    bits = shiftrightunsigned(xxhash64(lit(str(seed)), *keys), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def rounded_uniform(seed: int | str, key: Column | str, low: int, high: int) -> Column:
    """Return a rounded uniform value in [low, high]. Each endpoint gets half the usual weight."""
    return (F.round(uniform(seed, key) * (high - low)) + low).cast("int")

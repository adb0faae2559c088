"""Deterministic sampling of rows and of Cartesian products too large to materialize."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    floor,
    lit,
    sequence,
    transform,
    when,
    xxhash64,
)

from loadbay.concurrency import run_concurrently
from loadbay.functions.randomness import row_hash, uniform
from loadbay.operators.joins import lookup
from loadbay.operators.ordering import number_rows

COMBINATION = "_combination"
# Each base row's combinations are sampled in blocks sized for this expected number of hits.
HITS_PER_BLOCK = 4
# With a mean of four hits, the probability of exceeding this is negligible at double precision.
MAX_HITS = 40
# Block size when the sampling rate is 1.
FULL_BLOCK_SIZE = 1024


def bernoulli_sample(df: DataFrame, rate: float, seed: int) -> DataFrame:
    """Sample rows by hash with probability ``rate``; duplicates are kept or dropped together."""
    _check_rate(rate)
    return df.where(uniform(seed, row_hash(df.columns)) < rate)


def sample_combinations(
    base_df: DataFrame, key: str, other_dfs: Sequence[DataFrame], rate: float, seed: int
) -> DataFrame:
    """Sample each row of the tables' Cartesian product independently with probability ``rate``.

    Cost scales with ``base_df`` and the sample size, not with the full product: the other tables
    are indexed, combination indexes are sampled directly for each base row, and equi-joins fetch
    the rows. ``key`` must uniquely identify a base row, and column names must be unique across
    tables. ``_combination`` is a hash identifying each output row, for further deterministic draws.
    """
    _check_rate(rate)
    indexed_tables = run_concurrently(
        base_df.sparkSession, *[partial(_index_and_count, table) for table in other_dfs]
    )
    combinations_per_row = math.prod(row_count for _, row_count in indexed_tables)
    sampled_df = _sample_indexes(base_df, key, combinations_per_row, rate, seed)
    sampled_df = sampled_df.withColumn(COMBINATION, xxhash64(key, "_index"))
    stride = 1
    for table, row_count in indexed_tables:
        sampled_df = sampled_df.withColumn(
            "_row", expr(f"try_mod(_index div {stride}, {row_count})")
        )
        sampled_df = lookup(sampled_df, table, "_row", "inner")
        stride *= max(row_count, 1)
    return sampled_df.drop("_index", "_row")


def _check_rate(rate: float) -> None:
    if not 0 <= rate <= 1:
        raise ValueError(f"a sampling rate lies between 0 and 1, not at {rate}")


def _index_and_count(table: DataFrame) -> tuple[DataFrame, int]:
    indexed_df = number_rows(table, table.columns, "_row", start=0)
    return indexed_df, indexed_df.count()


def _sample_indexes(
    base_df: DataFrame, key: str, size: int, rate: float, seed: int
) -> DataFrame:
    """Emit each base row once per sampled ``_index`` in ``[0, size)``, sampling in blocks."""
    if size == 0 or rate == 0:
        return base_df.withColumn("_index", lit(0).cast("bigint")).limit(0)
    if rate == 1:
        block_size = min(size, FULL_BLOCK_SIZE)
        offsets = sequence(lit(0), lit(block_size - 1))
    else:
        hits_per_index = -math.log1p(-rate)
        block_size = min(size, max(1, int(HITS_PER_BLOCK / hits_per_index)))
        offsets = _sample_poisson_offsets(
            xxhash64(key, "_block"), block_size, hits_per_index * block_size, seed
        )
    blocks = sequence(lit(0).cast("bigint"), lit((size - 1) // block_size))
    return (
        base_df.withColumn("_block", explode(blocks))
        .withColumn("_offset", explode(offsets))
        .withColumn("_index", col("_block") * block_size + col("_offset"))
        .where(col("_index") < size)
        .drop("_block", "_offset")
    )


def _sample_poisson_offsets(
    block_hash: Column, block_size: int, mean_hits: float, seed: int
) -> Column:
    """Return the distinct offsets from a Poisson-distributed number of uniform draws.

    Each offset's hit count is an independent Poisson variable, so "hit at least once" is exactly
    a Bernoulli trial, and the cost depends only on the number of hits.
    """
    pmf = [
        math.exp(-mean_hits) * mean_hits**k / math.factorial(k) for k in range(MAX_HITS)
    ]
    cdf = lit(list(accumulate(pmf)))
    draw = uniform(f"{seed}/hits", block_hash)
    hits = F.filter(cdf, lambda cumulative_prob: draw >= cumulative_prob)
    offsets = transform(
        hits, lambda _, k: floor(uniform(f"{seed}/offset", block_hash, k) * block_size)
    )
    return when(draw >= pmf[0], array_distinct(offsets))

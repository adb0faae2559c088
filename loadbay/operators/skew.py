"""Hot key salting for skewed joins between two large tables.

Adaptive query execution measures skew in compressed bytes, and rows sharing a key compress so well
that a partition with tens of millions can go undetected. Here hot keys are detected by row count.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from loadbay.functions.numbers import total
from loadbay.operators.joins import as_list, lookup, unique_column_name
from loadbay.operators.sketches import (
    frequent_items,
    compute_sketch_estimates,
    value_count,
)
from loadbay.session import shuffle_partitions
from loadbay.sources.scratch import materialize

# A key is hot at this multiple of the mean rows per partition or 2% of all rows, whichever is less.
HOT_KEY_SKEW_FACTOR = 2
MAX_HOT_SHARE = 0.02
# Spark's frequency sketch allows at most a million counters; each candidate hot key needs twenty.
COUNTERS_PER_KEY, MAX_COUNTERS = 20, 1_000_000
# Salts hash to arbitrary partitions, so several per partition are needed to spread a key evenly.
SALTS_PER_PARTITION = 16

BROADCAST_BYTES_SETTING = "spark.loadbay.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
# Per-row hash table overhead, excluding the row's values.
ROW_OVERHEAD_BYTES = 64

# A function with the same signature as ``lookup``.
Lookup = Callable[..., DataFrame]


def get_salt_count(rows: DataFrame) -> int:
    """Return the number of salts needed to spread one key evenly across all shuffle partitions."""
    return SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)


def salted_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup`` with each hot key salted in proportion to its row count.

    The lookup table's row for a hot key is replicated once per salt. Detecting hot keys requires
    an extra scan of the join key columns of ``rows``.
    """
    join_keys = as_list(on)
    # Equal keys must have the same hash on both sides, even if their types differ.
    key_hash = xxhash64(
        *[col(name).try_cast(rows.schema[name].dataType) for name in join_keys]
    )
    total_salts = get_salt_count(rows)
    salt_counts = {
        hot_key: math.ceil(share * total_salts)
        for hot_key, share in _estimate_hot_key_shares(rows, key_hash).items()
    }
    if not salt_counts:
        return lookup(rows, table, join_keys, how)
    salt_col, hash_col, n_salts_col = (
        unique_column_name(rows, name) for name in ("_salt", "_hot", "_n_salts")
    )
    salt_counts_df = rows.sparkSession.tvf.explode(
        from_json(lit(json.dumps(salt_counts)), "map<string,int>")
    )
    hot_keys_df = salt_counts_df.selectExpr("bigint(key)", "value").toDF(
        hash_col, n_salts_col
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Safe to broadcast: there are at most max(50, number of partitions) hot keys.
        joined_df = df.join(broadcast(hot_keys_df), key_hash == col(hash_col), "left")
        return joined_df.withColumn(salt_col, salt).drop(hash_col, n_salts_col)

    n_salts = coalesce(n_salts_col, lit(1))
    # Unlike a random salt, the partition ID is stable across task retries.
    salted_df = add_salt(rows, pmod(spark_partition_id(), n_salts))
    replicated_df = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return lookup(salted_df, replicated_df, [*join_keys, salt_col], how).drop(salt_col)


def sized_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup`` against a table of unknown size, materializing and measuring it first.

    Tables up to ``spark.loadbay.maxBroadcastBytes`` are broadcast to avoid shuffling ``rows``.
    Larger tables use a shuffle join with salted hot keys. The result is the same either way.
    """
    materialized_df = materialize(table)
    return choose_lookup_strategy(materialized_df)(rows, materialized_df, on, how)


def choose_lookup_strategy(materialized_df: DataFrame) -> Lookup:
    """Measure a materialized table once and return a lookup function for any table of its size."""
    max_bytes = materialized_df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    row_bytes = octet_length(struct("*").cast("string")) + ROW_OVERHEAD_BYTES
    can_broadcast = materialized_df.agg(total(row_bytes)).first()[0] <= int(max_bytes)
    return _broadcast_lookup if can_broadcast else salted_lookup


def _broadcast_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    return lookup(rows, broadcast(table), on, how)


def _estimate_hot_key_shares(rows: DataFrame, key_hash: Column) -> dict[int, float]:
    """Map each hot key's hash to its estimated share of the rows."""
    min_share = min(
        HOT_KEY_SKEW_FACTOR / shuffle_partitions(rows.sparkSession), MAX_HOT_SHARE
    )
    max_hot_keys = min(math.ceil(1 / min_share), MAX_COUNTERS // COUNTERS_PER_KEY)
    hashes = rows.select(key_hash.alias("key"))
    top_k_sketch = frequent_items(
        hashes.key, max_hot_keys, COUNTERS_PER_KEY * max_hot_keys
    )
    sketches = {"n_rows": value_count(hashes.key), "top": top_k_sketch}
    return {
        hot_key: count / n_rows
        for n_rows, top_keys in compute_sketch_estimates(hashes, sketches).collect()
        for hot_key, count in top_keys
        if count * max_hot_keys >= n_rows
    }

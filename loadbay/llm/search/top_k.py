"""Exact distributed top-k search by inner product.

Vectors are hash-partitioned into shards of bounded size, each indexed once and materialised.
Queries are partitioned into blocks, each (shard, block) pair is searched independently, and the
per-shard results are merged. Neither side is broadcast, so both can be arbitrarily large.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from loadbay.functions.numbers import total
from loadbay.llm.search.impacts import ImpactIndex
from loadbay.llm.workers import prepare_workers
from loadbay.sources.scratch import materialize

# Approximate number of vector components per shard or query block (8 MB).
COMPONENTS_PER_PARTITION = 2**20

_MAX_TASKS = 100_000
_SHARD_SCHEMA = (
    "".join(f"{field.name} array<bigint>, " for field in fields(ImpactIndex))
    + "shard bigint"
)
_HIT_COLUMNS = ["query_id", "variant", "vec_id", "score"]


def quantise(embedding_col: str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    is_finite = forall(embedding_col, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        is_finite, transform(embedding_col, lambda x: floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class VectorIndex:
    """A materialised index over a table with ``vec_id`` and integer ``vector`` columns.

    For both vectors and queries, rows with a null id, vector or component are dropped, rows are
    deduplicated on id and vector, shorter vectors are zero-padded, and other columns are ignored.
    Components large enough that a score could overflow 64 bits raise an error.
    """

    shards: DataFrame
    n_shards: int
    part_size: int

    @classmethod
    def build(
        cls, vectors: DataFrame, part_size: int = COMPONENTS_PER_PARTITION
    ) -> VectorIndex:
        """Index every row. The shard hash includes the id, so identical vectors cause no skew."""

        def index_shard(key: tuple, rows: pa.Table) -> pa.Table:
            index = ImpactIndex.of(
                rows["vec_id"].to_numpy(), _to_matrix(rows["vector"])
            )
            return index.to_row().append_column("shard", pa.array(key))

        prepare_workers(vectors.sparkSession)
        sharded_vectors, n_shards = _partition_vectors(vectors, "shard", part_size)
        grouped = sharded_vectors.repartition(
            min(4 * n_shards, _MAX_TASKS), "shard"
        ).groupBy("shard")
        return cls(
            materialize(grouped.applyInArrow(index_shard, _SHARD_SCHEMA)),
            n_shards,
            part_size,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, part_size: int = COMPONENTS_PER_PARTITION
    ) -> VectorIndex:
        """Load an index written by ``save``. ``part_size`` only sets the query block size."""
        prepare_workers(spark)
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
        return cls(
            shards, shards.agg(zeroifnull(F.max("shard"))).first()[0] + 1, part_size
        )

    def save(self, path: str) -> None:
        """Save the index to a new folder, one shard per file so that readers load one at a time."""
        self.shards.write.option("maxRecordsPerFile", 1).parquet(path)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top k as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Ties are broken by smaller id, and a query never matches its own id. If there are fewer than
        k other rows, all are returned, so an empty index gives no results. Distinct queries that
        share an id are ranked separately.
        """

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            hits = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
            if len(shard) and len(block):
                ids = block["vec_id"].to_numpy()
                variants = block["variant"].to_numpy()
                results = ImpactIndex.from_row(shard).search(
                    ids, _to_matrix(block["vector"]), k
                )
                hits += [
                    [ids[indices], variants[indices], *top_k]
                    for indices, *top_k in results
                ]
            return pa.table(list(np.hstack(hits)), names=_HIT_COLUMNS)

        def replicate_and_group(df: DataFrame, replica_col: str, n_replicas: int):
            replica_ids = sequence(lit(0).cast("long"), lit(n_replicas - 1))
            replicated = df.withColumn(replica_col, explode(replica_ids))
            return replicated.repartition(n_tasks, "shard", "block").groupBy(
                "shard", "block"
            )

        blocks, n_blocks = _partition_vectors(queries, "block", self.part_size)
        n_tasks = min(4 * self.n_shards * n_blocks, _MAX_TASKS)
        hits = (
            replicate_and_group(self.shards, "block", n_blocks)
            .cogroup(replicate_and_group(blocks, "shard", self.n_shards))
            .applyInArrow(
                search_shard, ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
            )
        )
        rank_window = Window.partitionBy("query_id", "variant").orderBy(
            desc("score"), "vec_id"
        )
        ranked = hits.withColumn("rank", row_number().over(rank_window))
        return ranked.where(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def _partition_vectors(
    vectors: DataFrame, partition_col: str, part_size: int
) -> tuple[DataFrame, int]:
    """Return distinct valid rows with a ``variant`` hash and partition id, and the partition count."""
    is_valid = isnotnull("vec_id") & forall("vector", isnotnull)
    valid_vectors = materialize(
        vectors.where(is_valid)
        .select(col("vec_id").cast("long"), col("vector").cast("array<bigint>"))
        .distinct()
        .withColumn("variant", xxhash64("vec_id", "vector"))
    )
    n_partitions = (
        valid_vectors.agg(total(size("vector") + 1)).first()[0] // part_size + 1
    )
    return (
        valid_vectors.withColumn(partition_col, pmod("variant", lit(n_partitions))),
        n_partitions,
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    list_array = vectors.combine_chunks()
    sizes = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = list_array.flatten().to_numpy()
    return matrix

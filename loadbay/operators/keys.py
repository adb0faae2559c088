"""Candidate key validation and minimal key discovery."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    lit,
    min_by,
    pmod,
    when,
    zeroifnull,
)

from loadbay.functions.logic import all_of
from loadbay.functions.numbers import total
from loadbay.operators.counts import union_all

# Maximum duplicate groups sampled per non-unique column set, used to prune other candidates.
MAX_COUNTEREXAMPLES_PER_SET = 32

ColumnSet = frozenset[str]


def evaluate_candidate_keys(
    df: DataFrame, column_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Return uniqueness and null statistics for each candidate key."""

    def profile_key(columns: Sequence[str]) -> DataFrame:
        is_complete = all_of(isnotnull(name) for name in columns)
        group_size = col("_repeats")
        key_counts = df.groupBy(*columns).agg(F.count("*").alias("_repeats"))
        return key_counts.agg(
            lit(",".join(columns)).alias("column_set"),
            total(group_size).alias("n_rows"),
            total(when(~is_complete, group_size)).alias("n_null_rows"),
            count_if(is_complete).alias("n_distinct"),
            zeroifnull(F.max(when(is_complete, group_size))).alias("max_repeats"),
        )

    key_stats = union_all(map(profile_key, column_sets))
    return key_stats.withColumn("is_key", col("n_distinct") == col("n_rows"))


def find_minimal_keys(df: DataFrame, columns: Sequence[str]) -> list[tuple[str, ...]]:
    """Find all minimal unique column combinations, treating nulls as equal.

    Each pass tests the smallest remaining candidates on the whole table, shuffling only hashes.
    A candidate is confirmed when no two rows share its hash. It is rejected only when two rows have
    equal values for it, so a hash collision costs an extra pass but never changes the result. Such
    rows prune every subset of the columns they agree on, which leaves few candidates to test.
    """
    candidates = {frozenset([name]) for name in columns}
    confirmed: set[ColumnSet] = set()
    seeds = count()
    while untested := sorted(candidates - confirmed, key=sorted):
        hashed = _hash_column_sets(df, columns, untested, next(seeds))
        duplicates = _sample_duplicate_hashes(hashed)
        confirmed |= set(untested) - {
            untested[set_index] for set_index, _ in duplicates
        }
        for agree_set in _find_agree_sets(
            hashed, columns, [digest for _, digest in duplicates]
        ):
            candidates = _extend_candidates(candidates, agree_set, columns)
    return sorted(tuple(name for name in columns if name in key) for key in candidates)


def _hash_column_sets(
    df: DataFrame, columns: Sequence[str], column_sets: Sequence[ColumnSet], seed: int
) -> DataFrame:
    """Emit each ``row`` once per set, with its index (``number``) and two 64-bit hash halves."""

    def build_hash_expr(column_set: ColumnSet, half: int) -> str:
        hash_args = ", ".join(f"`{name}_{half}`" for name in sorted(column_set))
        return f"xxhash64({hash_args})"

    # Hash each column once for all sets. This also stops xxhash64 from skipping nulls.
    column_hashes = [
        f"xxhash64({seed}, {half}, `{name}`) AS `{name}_{half}`"
        for name in columns
        for half in (0, 1)
    ]
    stack_args = ", ".join(
        f"{set_index}, {build_hash_expr(column_set, 0)}, {build_hash_expr(column_set, 1)}"
        for set_index, column_set in enumerate(column_sets)
    )
    return (
        df.select(*columns)
        .selectExpr("struct(*) AS row", *column_hashes)
        .selectExpr(
            "row", f"stack({len(column_sets)}, {stack_args}) AS (number, hash, rest)"
        )
    )


def _sample_duplicate_hashes(hashed: DataFrame) -> list[tuple[int, int]]:
    """Return a sample of (set index, hash) pairs for every column set with duplicate hashes.

    Small groups are preferred, since their rows tend to agree on more columns.
    """
    duplicates = hashed.groupBy("number", "hash", "rest").count().where("count > 1")
    sampled = duplicates.groupBy(
        "number", pmod("hash", MAX_COUNTEREXAMPLES_PER_SET)
    ).agg(min_by("hash", "count").alias("hash"))
    return [(row.number, row.hash) for row in sampled.collect()]


def _find_agree_sets(
    hashed: DataFrame, columns: Sequence[str], hashes: Sequence[int]
) -> set[ColumnSet]:
    """For each given hash group, return the columns on which two of its rows have equal values."""
    if not hashes:
        return set()
    agreements = (
        hashed.where(f"hash IN ({', '.join(map(str, hashes))})")
        .groupBy("number", "hash", "rest")
        .agg(
            F.count("*").alias("n"),
            F.min("row").alias("one"),
            F.max("row").alias("other"),
        )
        .where("n > 1")
        .selectExpr(
            *[f"one.`{name}` <=> other.`{name}` AS `{name}`" for name in columns]
        )
        .distinct()
    )
    return {
        frozenset(name for name in columns if row[name]) for row in agreements.collect()
    }


def _extend_candidates(
    candidates: set[ColumnSet], agree_set: ColumnSet, columns: Sequence[str]
) -> set[ColumnSet]:
    """Extend each candidate contained in ``agree_set`` by one column from outside that set."""
    retained = {key for key in candidates if not key <= agree_set}
    extended = {
        key | {name}
        for key in candidates - retained
        for name in set(columns) - agree_set
    }
    return retained | {
        key for key in extended if not any(subset <= key for subset in retained)
    }

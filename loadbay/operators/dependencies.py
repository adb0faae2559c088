"""Data profiling to discover foreign keys and functional dependencies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, IntegralType

from loadbay.functions.numbers import total
from loadbay.operators.counts import union_all
from loadbay.operators.joins import lookup
from loadbay.operators.membership import mark_present
from loadbay.sources.scratch import materialize
from loadbay.sources.tables import small_table


def find_foreign_key_candidates(
    child: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Measure the containment of each ``child`` column in each named single-column parent.

    All pairs are measured by grouping the distinct values, which avoids a join per pair. Values
    found in the same parents are aggregated first, so only a few totals are exploded into pairs.
    """
    child_cols = child.columns
    source_ids = {name: index for index, name in enumerate([*child_cols, *parents])}
    sources = [child.select(posexplode(array(*child_cols)).alias("source", "value"))]
    for name, parent in parents.items():
        sources.append(parent.toDF("value").withColumn("source", lit(source_ids[name])))
    row_counts = {
        name: total(when(col("source") == index, col("count")))
        for name, index in source_ids.items()
    }
    value_counts = (
        union_all(sources)
        .where("value IS NOT NULL")
        .groupBy("source", "value")
        .count()
        .groupBy("value")
        .agg(
            _as_map({name: row_counts[name] for name in child_cols}).alias("children"),
            array(*[row_counts[name] > 0 for name in parents]).alias("in_parents"),
        )
    )
    membership_counts = (
        value_counts.select(
            explode("children").alias("child_column", "n_rows"), "in_parents"
        )
        .groupBy("child_column", "in_parents")
        .agg(
            count_if(col("n_rows") > 0).alias("n_values"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    found_by_parent = map_from_arrays(lit(list(parents)), "in_parents")
    found = col("found")
    pair_stats = (
        membership_counts.select(
            "*", explode(found_by_parent).alias("parent_column", "found")
        )
        .groupBy("child_column", "parent_column")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.sum(when(found, col("n_values"))).alias("n_found"),
            F.sum(when(~found, col("n_rows"))).alias("orphan_rows"),
        )
    )
    pairs = [
        {"child_column": c, "parent_column": p} for c in child_cols for p in parents
    ]
    return _fill_missing_pairs(pairs, pair_stats).selectExpr(
        "* EXCEPT (orphan_rows)",
        "try_divide(n_found, n_values) AS containment",
        "orphan_rows",
    )


def find_functional_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Test each ordered column pair for a functional dependency and count the violations.

    For the dependency to hold, each determinant value can keep only the rows with its most frequent
    dependent value. That is one row unless a value pair repeats, so only repeated values and pairs
    need further analysis.
    """
    values = _cast_to_common_type(df, columns)
    value_counts = materialize(_count_repeated_values(values))
    repeated = value_counts.where("count > 1").drop("n_values")
    column_stats = value_counts.groupBy("a").agg(
        F.sum("n_values").alias("n_values"),
        count("value").alias("n_repeated"),
        F.sum(col("count") - 1).alias("n_repeats"),
    )
    totals = {row.a: row.asDict() for row in column_stats.collect()}
    high_cardinality_index = max(totals, key=lambda a: totals[a]["n_values"], default=0)
    cooccurrences = _count_max_cooccurrences(values, repeated, high_cardinality_index)
    pair_stats = (
        lookup(cooccurrences, repeated, ["a", "value"], "inner")
        .groupBy("a", "b")
        .agg(
            count_if(col("together") == col("count")).alias("n_faithful"),
            F.sum(col("together") - 1).alias("n_kept"),
        )
    )
    zero_totals = dict.fromkeys(column_stats.columns, 0)
    pairs = [
        {
            **totals.get(a, zero_totals),
            "a": a,
            "b": b,
            "determinant": col_a,
            "dependent": col_b,
        }
        for (a, col_a), (b, col_b) in permutations(enumerate(columns), 2)
    ]
    return _fill_missing_pairs(pairs, pair_stats).selectExpr(
        "determinant",
        "dependent",
        "n_values",
        "n_repeated - n_faithful AS n_violating",
        "n_repeats - n_kept AS rows_to_remove",
        "n_repeated = n_faithful AS holds",
    )


def _count_repeated_values(df: DataFrame) -> DataFrame:
    """Return the ``count`` of each repeated ``value`` per column index ``a``.

    A column's values that occur only once are collapsed into one row, with a null value, a count
    of 1 and their number in ``n_values``.
    """
    return (
        df.select(posexplode(array(*df.columns)).alias("a", "value"))
        .where("value IS NOT NULL")
        .groupBy("a", "value")
        .count()
        .groupBy("a", when(col("count") > 1, col("value")).alias("value"), "count")
        .agg(count("*").alias("n_values"))
    )


def _count_max_cooccurrences(
    df: DataFrame, repeated: DataFrame, high_cardinality_index: int
) -> DataFrame:
    """Count how often each ``value`` of column ``a`` occurs with its most frequent value of ``b``.

    Only counts above 1 are returned, as ``together``. Each unordered column pair is counted once
    and used for both directions. The highest-cardinality column is usually almost unique, so it is
    paired only on rows where its value is repeated or null.
    """
    columns = df.columns
    high_cardinality_col = df.columns[high_cardinality_index]
    duplicates = repeated.where(col("a") == high_cardinality_index).select(
        col("value").alias(high_cardinality_col)
    )
    pairs = list(combinations(range(len(columns)), 2))
    stack_args = ", ".join(
        f"{a}, {b}, `{columns[a]}`, `{columns[b]}`" for a, b in pairs
    )
    return (
        mark_present(df, high_cardinality_col, _repeats=duplicates)
        .selectExpr(
            f"_repeats OR `{high_cardinality_col}` IS NULL AS paired",
            f"stack({len(pairs)}, {stack_args}) AS (left, right, left_value, right_value)",
        )
        .where(f"paired OR {high_cardinality_index} NOT IN (left, right)")
        .groupBy("left", "right", "left_value", "right_value")
        .count()
        .where("count > 1")
        .selectExpr(
            "stack(2, left, right, left_value, right, left, right_value) AS (a, b, value)",
            "count",
        )
        .groupBy("a", "b", "value")
        .agg(F.max("count").alias("together"))
    )


def _fill_missing_pairs(pairs: Sequence[Mapping], pair_stats: DataFrame) -> DataFrame:
    """Fill in zero counts for pairs without statistics. At most one row per pair is broadcast."""
    all_pairs = small_table(pair_stats.sparkSession, pairs)
    join_keys = [name for name in all_pairs.columns if name in pair_stats.columns]
    return all_pairs.join(broadcast(pair_stats), join_keys, "left").fillna(0)


def _as_map(values: Mapping[str, Column]) -> Column:
    return map_from_arrays(lit(list(values)), array(*values.values()))


def _cast_to_common_type(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to bigint if that is lossless (all integers or dates), else to string."""
    date_cols = [name for name in columns if df.schema[name].dataType == DateType()]
    values = df.withColumns({name: unix_date(name) for name in date_cols}).select(
        *columns
    )
    all_integers = all(
        isinstance(field.dataType, IntegralType) for field in values.schema
    )
    common_type = "bigint" if all_integers else "string"
    return values.select(*[col(name).cast(common_type) for name in columns])

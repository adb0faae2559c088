"""Connected components of rows that are transitively linked by shared values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from loadbay.operators.skew import (
    Lookup,
    choose_lookup_strategy,
    salted_lookup,
    get_salt_count,
)
from loadbay.sources.scratch import materialize, materialize_result


def build_edges_by_shared_value(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Build edges (``a``, ``b``) that connect all keys with the same non-null value.

    Each group is salted into buckets. Every key links to its bucket's minimum key (the leader), and
    every leader links to the minimum leader. So n keys produce n - 1 edges, and no single task or
    node receives all of a large group.
    """
    salt = pmod(xxhash64(key), get_salt_count(df))
    leader = F.min(key).over(Window.partitionBy(value_col, salt))
    # In the second window, leaders share the null bucket and other keys keep their salt bucket.
    bucket = when(col(key) != col("_leader"), salt)
    parent = F.min("_leader").over(Window.partitionBy(value_col, bucket))
    return (
        df.where(isnotnull(value_col))
        .withColumn("_leader", leader)
        .select(col(key).alias("a"), parent.alias("b"))
        .where("a != b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``cluster_id`` (minimum member) and ``cluster_size``.

    Each iteration labels every node with the first of itself and its neighbours in a random order,
    then merges nodes that share a label (Łącki et al., "Connected Components at Scale via
    Local Contractions", 2018). The graph shrinks by a constant factor each time, so any chain
    converges in a logarithmic number of iterations, and no adjacency list is ever collected.
    Each order is used for two iterations, enough to collapse a star of any size. Labels are
    broadcast once small enough; until then the joins salt hub nodes and large clusters' labels.
    """
    labels = materialize_result(
        edges.sparkSession, lambda: _compute_component_labels(edges)
    )
    clusters = labels.groupBy("name").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return salted_lookup(labels, clusters, "name", "inner").drop("name")


def _compute_component_labels(edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` with a label, ``name``, that is unique to its component."""
    label_history = []
    edges = materialize(edges.where("a != b"))
    while not label_history or not edges.isEmpty():
        labels = materialize(
            _label_by_min_neighbour(edges, seed=len(label_history) // 2)
        )
        lookup = choose_lookup_strategy(labels)
        label_history.append((labels, lookup))
        edges = materialize(_contract_edges(edges, labels, lookup))
    final_labels, lookup = label_history.pop()
    for previous_labels, previous_lookup in reversed(label_history):
        joined = lookup(
            previous_labels, final_labels.toDF("name", "later_name"), "name"
        )
        final_labels = joined.selectExpr("node", "coalesce(later_name, name) AS name")
        lookup = previous_lookup
    return final_labels


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its new label, ``name``: itself or the neighbour of lowest hash.

    Hashes of 64-bit integers do not collide, so there are no ties.
    """

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(str(seed)), node_col)

    label = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), label.alias("name")
    )
    return endpoints.groupBy("node").agg(
        min_by("name", hash_node("name")).alias("name")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame, lookup: Lookup) -> DataFrame:
    relabelled = lookup(
        lookup(edges, labels.toDF("a", "new_a"), "a"), labels.toDF("b", "new_b"), "b"
    )
    return (
        relabelled.where("new_a != new_b")
        .selectExpr("greatest(new_a, new_b) AS a", "least(new_a, new_b) AS b")
        .distinct()
    )

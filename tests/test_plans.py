"""Tests for physical plan properties that matter at scale: pushdown, join strategy and skew."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from loadbay.operators.joins import lookup
from loadbay.operators.membership import (
    BROADCAST_SETTING,
    mark_in_dimension,
    mark_present,
    split_snapshot,
)
from loadbay.operators.skew import BROADCAST_BYTES_SETTING, salted_lookup, sized_lookup
from loadbay.queries import get_queries_by_name, changes, reports, streams
from loadbay.sources.scratch import materialize
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.runs import parametrize_runs

UNSCALABLE_OPERATORS = (
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)


@parametrize_runs(*get_queries_by_name().values(), on=["awkward"])
def test_executed_plans_avoid_cross_joins_and_python_udfs(run):
    # The coverage report needs a cross join to list every branch and product pair.
    expected = ["CartesianProduct"] if run.query is reports.combination_coverage else []
    assert re.findall(UNSCALABLE_OPERATORS, " ".join(run.work.steps)) == expected


@parametrize_runs(streams.stream_sales_load, on=["awkward"])
def test_captures_upstream_plans_of_materialized_result(run):
    assert "Join" not in run.plan and "SortMergeJoin" in run.work.steps


@parametrize_runs(
    reports.sales_of_year,
    reports.lookup_sale,
    changes.extract_after_watermark,
    on=["medium"],
)
def test_filters_are_pushed_down_to_parquet_scan(run):
    assert re.search(r"PushedFilters: \[.*(GreaterThan|EqualTo)", run.plan)


def assert_join_not_skewed(spark, join, hot_key):
    skewed_df = spark.range(60_000, numPartitions=16).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = join(skewed_df, spark.range(30_000).toDF("key"))
    partition_ids_df = joined_df.select(
        spark_partition_id().alias("task"), F.hash("*").alias("row")
    )
    partition_sizes = [
        row[1]
        for row in collect_sorted_rows(
            partition_ids_df.groupBy("task").agg(count("*"), F.max("row"))
        )
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 6_000


def by_aggregated_lookup(rows, keys):
    return lookup(rows, keys.groupBy("key").count(), "key")


def by_two_lookups(rows, keys):
    return lookup(
        by_aggregated_lookup(rows, keys), keys.withColumn("copy", keys.key), "key"
    )


def by_two_memberships(rows, keys):
    return mark_present(mark_present(rows, "key", one=keys), "key", other=keys)


@pytest.mark.parametrize(
    "join", [by_aggregated_lookup, by_two_lookups, by_two_memberships]
)
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skew_join_splits_hot_key_across_tasks(
    spark, settings, as_on_a_cluster, join, hot_key
):
    # Scale Spark's partition and AQE skew settings down to the size of the test data.
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    assert_join_not_skewed(spark, join, hot_key)


@pytest.mark.parametrize("join", [salted_lookup, sized_lookup])
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salting_distributes_hot_key_below_aqe_skew_threshold(
    spark, settings, as_on_a_cluster, join, hot_key
):
    settings({"spark.sql.shuffle.partitions": "32"})
    assert_join_not_skewed(spark, partial(join, on="key"), hot_key)


def test_hot_key_is_distributed_when_dimension_cannot_be_broadcast(
    spark, settings, as_on_a_cluster
):
    settings({"spark.sql.shuffle.partitions": "32"})
    assert_join_not_skewed(
        spark, lambda rows, keys: mark_in_dimension(rows, "key", known=keys), "7"
    )


@pytest.mark.parametrize(("partitions", "salted"), [("8", False), ("1000", True)])
def test_hot_key_threshold_depends_on_shuffle_partition_count(
    spark, settings, partitions, salted
):
    settings({"spark.sql.shuffle.partitions": partitions})
    df = spark.range(50_000).selectExpr("IF(id % 100 = 0, 7, id) AS key")
    assert (
        "_salt"
        in get_physical_plan(salted_lookup(df, spark.range(9).toDF("key"), "key"))
    ) == salted


@pytest.mark.parametrize(("width", "shuffled"), [(10, False), (1000, True)])
def test_sized_lookup_broadcasts_based_on_measured_bytes(
    spark, settings, width, shuffled
):
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_BYTES_SETTING: "5000"}
    )
    lookup_df = spark.range(10).selectExpr("id", f"repeat('x', {width}) AS text")
    joined_df = sized_lookup(spark.range(1000), lookup_df, "id", "inner")
    assert (
        "Exchange hashpartitioning" in get_physical_plan(joined_df)
    ) == shuffled and joined_df.count() == 10


def test_salted_join_matches_unsalted_join(spark, as_on_a_cluster):
    df = spark.range(900).selectExpr(
        "int(IF(id % 3 = 0, 7, nullif(id, 5))) AS key", "id"
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS found")
    for how in ("left", "inner", "left_anti"):
        salted_df, unsalted_df = (
            join(df, lookup_df, "key", how) for join in (salted_lookup, lookup)
        )
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)


def test_salted_join_preserves_column_pruning(spark):
    df = materialize(
        spark.range(100).selectExpr("7L AS key", "id AS used", "-id AS unused")
    )
    plan = get_physical_plan(
        salted_lookup(df, spark.range(9).toDF("key"), "key", "inner").select("used")
    )
    assert "_salt" in plan and "unused" not in plan


@pytest.mark.parametrize(("limit", "shuffled"), [("100", False), ("99", True)])
def test_split_snapshot_avoids_shuffle_for_small_increment(
    spark, settings, limit, shuffled
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_SETTING: limit})
    hashed_ids_df = spark.range(100_000).selectExpr(
        "xxhash64(id) AS id", "id AS number"
    )
    snapshot_df = materialize(hashed_ids_df)
    new_df, _ = split_snapshot(snapshot_df, snapshot_df.where("number >= 100"), "id")
    assert ("Exchange hashpartitioning" in get_physical_plan(new_df)) == shuffled
    assert new_df.count() == 100

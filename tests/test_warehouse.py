"""Tests for warehouse read visibility with in-progress, committed and failed writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from loadbay.concurrency import run_concurrently
from loadbay.errors import ConcurrentWriteError, LoadError, SchemaMismatchError
from loadbay.plans.maintenance import compact, find_unused_folders
from loadbay.sources.scratch import CHECKPOINT_SETTING, materialize, shared_root
from loadbay.sources.warehouse import Transaction, Warehouse
from tests.builders import create_df, table
from tests.compare import assert_rows


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def uri_to_path(uri):
    return Path(uri.removeprefix("file:"))


def test_failed_transaction_commits_no_writes(spark, warehouse):
    warehouse.once("first", Transaction.replace, "t", spark.range(2))
    with pytest.raises(
        Exception, match="disk full"
    ), warehouse.transaction() as transaction:
        transaction.replace("t", spark.range(5))
        transaction.append(
            "u", spark.range(1).selectExpr("string(raise_error('disk full')) AS x")
        )
    assert reopen_warehouse(warehouse).tables() == {"t"}
    assert_rows(reopen_warehouse(warehouse).read("t"), [(0,), (1,)])
    assert len(find_unused_folders(warehouse)) == 1


def test_labelled_job_is_idempotent_and_previous_snapshot_stays_readable(
    spark, warehouse
):
    for label, id_range in [("a", (0, 1)), ("b", (1, 2)), ("a", (7, 9))]:
        reopen_warehouse(warehouse).once(
            label, Transaction.append, "t", spark.range(*id_range)
        )
    assert warehouse.labels() == ["a", "b"]
    assert warehouse.row_count("t") == 2
    assert_rows(warehouse.read("t", before="b"), [(0,)])
    assert_rows(warehouse.written("t", "b"), [(1,)])


@pytest.mark.parametrize("clash", ["label", "read", "write"])
def test_conflicting_transaction_raises_concurrent_write_error(spark, warehouse, clash):
    label = "quick" if clash == "label" else "slow"
    with pytest.raises(ConcurrentWriteError), warehouse.transaction(
        label
    ) as transaction:
        if clash == "read":
            warehouse.highest("t", "id")
        if clash == "write":
            transaction.append("t", spark.range(5))
        reopen_warehouse(warehouse).once(
            "quick", Transaction.append, "t", spark.range(1)
        )
    assert (warehouse.labels(), warehouse.row_count("t")) == (["quick"], 1)


def test_concurrent_transactions_on_different_tables_both_commit(spark, warehouse):
    with warehouse.transaction("slow") as transaction:
        transaction.append("t", spark.range(1))
        reopen_warehouse(warehouse).once(
            "quick", Transaction.append, "u", spark.range(1)
        )
    assert reopen_warehouse(warehouse).labels() == ["quick", "slow"]


def test_append_resolves_columns_by_name_or_position_and_enforces_schema(
    spark, warehouse
):
    with warehouse.transaction() as transaction:
        transaction.append("t", create_df(spark, "a int, b string", [(1, "x")]))
        transaction.append(
            "t", create_df(spark, "b string, a int, _note int", [("y", 2, 0)])
        )
        transaction.append(
            "t", create_df(spark, "p int, q string", [(3, "z")]), by_name=False
        )
        for schema in ("a int", "a bigint, b string", "a int, b string, c int"):
            with pytest.raises(SchemaMismatchError):
                transaction.append("t", create_df(spark, schema, []))
    assert_rows(warehouse.read("t"), [(1, "x"), (2, "y"), (3, "z")])


def test_reading_missing_table_raises_unless_schema_is_given(warehouse):
    with pytest.raises(LoadError):
        warehouse.read("t")
    assert warehouse.read("t", {"id": "int"}).dtypes == [("id", "int")]


def test_reads_only_requested_year_of_fact_table(spark, warehouse):
    sales_df = table(
        spark, "venta", [{"fecha": date(year, 6, 1)} for year in (2019, 2020, 2021)]
    )
    warehouse.once("load", Transaction.append, "venta", sales_df)
    sales_2020_df = warehouse.read("venta", years=[2020])
    assert sales_2020_df.columns == sales_df.columns
    assert_rows(sales_2020_df.select("fecha"), [(date(2020, 6, 1),)])


def test_adopted_parquet_preserves_partition_column_values(spark, warehouse, tmp_path):
    df = create_df(spark, "a int, b int", [(1, 2), (3, 4)])
    df.write.partitionBy("a").parquet(f"{tmp_path}/given")
    warehouse.once(
        "start", Transaction.adopt, "t", f"{tmp_path}/given", dict(df.dtypes)
    )
    warehouse.once("more", Transaction.append, "t", df)
    assert_rows(warehouse.read("t"), [(1, 2), (3, 4)] * 2)


def test_compaction_reduces_file_count_and_preserves_rows(spark, warehouse):
    warehouse.once("load", Transaction.append, "t", spark.range(40, numPartitions=8))
    compact(warehouse, "t")
    assert len(warehouse.read("t").inputFiles()) == 1
    assert_rows(warehouse.read("t"), zip(range(40)))


def test_transaction_cleans_up_only_its_own_scratch_files(spark, warehouse):
    pre_transaction_df = materialize(spark.range(1))
    with warehouse.transaction():
        materialized_dfs = run_concurrently(
            spark, *[lambda: materialize(spark.range(1))] * 2
        )
        scratch_paths = [
            uri_to_path(uri) for df in materialized_dfs for uri in df.inputFiles()
        ]
        assert all(
            path.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
            for path in scratch_paths
        )
        assert all(path.exists() for path in scratch_paths)
    assert scratch_paths and not any(path.exists() for path in scratch_paths)
    assert_rows(pre_transaction_df, [(0,)])


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LoadError, match=CHECKPOINT_SETTING):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))

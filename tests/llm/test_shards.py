"""Tests for shard files written directly by Spark tasks, under task retries and job failure."""

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from loadbay.llm.shards import (
    create_shard,
    open_shard,
    read_manifest,
    read_shards,
    write_shards,
)
from tests.compare import assert_rows

FILES_SCHEMA = pa.schema({"file": pa.string()})


def make_failing_writer(n_failures):
    """Return a writer of two files per task that fails during the second on its first `n_failures` attempts."""

    def write_partition(batches, prefix):
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        for shard_index, shard_rows in enumerate([ids[:2], ids[2:]]):
            with create_shard(path := f"{prefix}-{shard_index}.bin") as stream:
                stream.write(bytes(shard_rows))
                if shard_index and TaskContext.get().attemptNumber() < n_failures:
                    raise ConnectionError("the executor is lost")
            yield {"file": path}

    return write_partition


def test_retried_task_writes_each_row_exactly_once(spark, tmp_path):
    def read_shard(manifest_entry):
        with open_shard(manifest_entry["file"]) as file:
            yield pa.record_batch({"id": list(file.read())})

    folder = tmp_path / "out"
    write_shards(
        spark.range(12, numPartitions=3),
        str(folder),
        make_failing_writer(1),
        FILES_SCHEMA,
    )
    result_df = read_shards(
        read_manifest(spark, str(folder)), read_shard, pa.schema({"id": pa.int64()})
    )
    assert_rows(result_df, zip(range(12)))
    assert len(list(folder.glob("shard-*"))) == 6


def test_failed_job_does_not_commit_manifest(spark, tmp_path):
    folder = tmp_path / "out"
    with pytest.raises(PySparkException, match="the executor is lost"):
        write_shards(
            spark.range(4, numPartitions=1),
            str(folder),
            make_failing_writer(99),
            FILES_SCHEMA,
        )
    with pytest.raises(PySparkException):
        read_manifest(spark, str(folder))

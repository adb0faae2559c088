"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from loadbay.errors import LoadError
from loadbay.sources.files import Files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset.

    It then gets a temporary folder, which is removed when the process ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise LoadError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="loadbay-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_persistent_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root that no job cleans up."""
    return f"{shared_root(spark)}/loadbay/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up by the enclosing ``scratch_scope``, if any."""
    scope_dir = _scope.get()
    return (
        f"{scope_dir}/{prefix}-{uuid.uuid4().hex}"
        if scope_dir
        else new_persistent_path(spark, prefix)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit, so they do not accumulate in long-running jobs.

    DataFrames materialized inside the block cannot be read after it exits.
    """
    parent_dir = f"{shared_root(spark)}/loadbay"
    with Files(spark, parent_dir).temporary_folder(parent_dir) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and return a DataFrame backed by that copy.

    Downstream steps see the same rows even if executors are lost. They also get column pruning and
    accurate size statistics, which let Spark broadcast a small result.
    """
    return _write_and_read_back(new_scratch_path(df.sparkSession, "rows"), df)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """``materialize`` the result of a multi-pass computation and delete its intermediate files."""
    output_dir = new_scratch_path(spark, "rows")
    with scratch_scope(spark):
        return _write_and_read_back(output_dir, compute())


def _write_and_read_back(output_dir: str, df: DataFrame) -> DataFrame:
    df.write.parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)

"""Read and write sharded datasets in formats that Spark has no writer for.

Each task writes its own shards, named by partition ID, and emits one row per shard. Spark commits
those rows as the directory's manifest, which is the source of truth for readers. A shard is renamed
to its final path only when complete, so a retried task replaces whole files, and a failed job
leaves no manifest. Tasks access the directory through ``pyarrow.fs``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.pandas.types import from_arrow_schema

from loadbay.llm.workers import prepare_workers
from loadbay.sources.files import Files

MANIFEST = "manifest.parquet"

# Takes a partition's batches and the required path prefix; yields one manifest record per file.
ShardWriter = Callable[[Iterator[pa.RecordBatch], str], Iterator[dict]]


def write_shards(
    df: DataFrame, folder: str, write_fn: ShardWriter, manifest_schema: pa.Schema
) -> None:
    """Write shards to a directory that must not exist yet. Manifest records must have ``file``."""
    spark = df.sparkSession
    fs = Files(spark, folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    fs.make_folder(folder)
    folder = fs.qualify(folder)
    prepare_workers(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = f"{folder}/shard-{TaskContext.get().partitionId():07d}"
        for record in write_fn(batches, prefix):
            file_name = record["file"].removeprefix(f"{folder}/")
            yield pa.RecordBatch.from_pylist(
                [record | {"file": file_name}], manifest_schema
            )

    manifest_df = df.mapInArrow(write_partition, from_arrow_schema(manifest_schema))
    manifest_df.write.parquet(f"{folder}/{MANIFEST}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory's manifest, expanding each ``file`` to its fully qualified path."""
    folder = Files(spark, folder).qualify(folder)
    manifest_df = spark.read.parquet(f"{folder}/{MANIFEST}")
    return manifest_df.withColumn("file", concat(lit(f"{folder}/"), "file"))


def read_shards(
    files_df: DataFrame,
    read_fn: Callable[[dict], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Read shards by calling ``read_fn`` on each row of ``files_df``, about one file per task."""
    prepare_workers(files_df.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in batch.to_pylist():
                yield from read_fn(record)

    repartitioned_df = files_df.repartition(max(files_df.count(), 1))
    return repartitioned_df.mapInArrow(read_partition, from_arrow_schema(schema))


@contextmanager
def create_shard(path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``path`` on success."""
    fs, target_path = _resolve_path(path)
    parent_dir, _, file_name = target_path.rpartition("/")
    temp_path = f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, target_path)


def open_shard(path: str) -> pa.NativeFile:
    """Open a shard for random-access reads."""
    fs, source_path = _resolve_path(path)
    return fs.open_input_file(source_path)


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and path."""
    if path.startswith(("file:", "/")):
        return LocalFileSystem(), re.sub("^file:/+", "/", path)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))

"""Run this package's NumPy code inside Spark tasks with bounded memory."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

import loadbay
from loadbay.llm.arrays import slice_by_size
from loadbay.sources.files import Files
from loadbay.sources.scratch import shared_root

SLICE_BYTES = 2**20
# Spark's default 64 MB batches are held in memory several times, across the JVM and Python.
BATCH_BYTES = 2**22

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors, and cap the Arrow batch size unless it is already set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(loadbay.__file__).parent
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{shared_root(spark)}/loadbay/library-{uuid.uuid4().hex}.zip"
        fs = Files(spark, path)
        fs.create(path, buffer.getvalue())
        sc.addPyFile(fs.qualify(path))
        _shipped_app_ids.add(sc.applicationId)


def sanitize_text(column: str) -> Column:
    """Sanitize text for all operators: replace null with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes):
        yield texts[row_slice]


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``sanitize_text(column)``, one slice at a time.

    Working memory scales with the slice size rather than Spark's batch size, and no other column
    is serialized to Python.
    """
    prepare_workers(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts, slice_bytes)]
        )

    return arrow_udf(process_batch, return_type)(sanitize_text(column))

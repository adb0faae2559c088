"""Persist a trained model as a single small file on any file system Spark can write to."""

from __future__ import annotations

import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from loadbay.sources.files import Files


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Save named arrays to a ``.npz`` file, which must not already exist."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    Files(spark, path).create(path, buffer.getvalue())


def load_arrays(spark: SparkSession, path: str) -> Mapping[str, np.ndarray]:
    """Load the arrays written by ``save_arrays``."""
    return np.load(io.BytesIO(Files(spark, path).read(path)))

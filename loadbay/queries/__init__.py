"""Predefined jobs and reports, each a function of ``(spark, data_dir)``.

``data_dir`` contains one ``<table>.parquet`` per table and is treated as read-only. Queries that
write data use a new warehouse under the shared scratch directory and return the written rows.

Each ``*_sql`` module defines the matching module's expected results in DuckDB SQL for the tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "staging",
    "customers",
    "loads",
    "facts",
    "changes",
    "trails",
    "quality",
    "profiles",
    "reports",
    "streams",
    "learned",
)


def get_queries_by_name() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

"""End-to-end query runs, executed before the tests that assert on them.

On small tables, Spark planning and scheduling dominate query time. The runs required by the
selected tests are therefore executed concurrently, a few at a time, and shared between tests.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pytest
from pyspark.sql import SparkSession

from loadbay.operators.membership import BROADCAST_SETTING
from loadbay.operators.skew import BROADCAST_BYTES_SETTING
from loadbay.queries import Query
from tests.compare import Result, get_physical_plan
from tests.events import EventLog, Work

# Disable broadcasts and shuffle partition coalescing so small tables behave like large ones.
CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_SETTING: "-1",
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
ALL_DATASET_KINDS = ("medium", "awkward", "empty")


@dataclass(frozen=True)
class Run:
    """The result, final physical plan and total execution metrics of a query on one dataset."""

    query: Query
    data_dir: str
    result: Result
    plan: str
    work: Work

    @classmethod
    def of(
        cls, query: Query, spark: SparkSession, data_dir: str, event_log: EventLog
    ) -> Run:
        with event_log.watch() as metrics:
            df = query(spark, data_dir)
            plan = get_physical_plan(df)
            result = Result.of(df)
        return cls(query, data_dir, result, plan, metrics)


def parametrize_runs(
    *queries: Query, on: Sequence[str] = ALL_DATASET_KINDS
) -> pytest.MarkDecorator:
    """Parametrize the ``run`` fixture with every combination of query and dataset kind."""
    cases = [
        pytest.param((query, kind), id=f"{query.__name__}-{kind}")
        for query in queries
        for kind in on
    ]
    return pytest.mark.parametrize("run", cases, indirect=True)

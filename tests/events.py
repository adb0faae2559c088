"""Collect execution metrics for a block of code from the Spark event log."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

_SQL_EVENT_PREFIX = "org.apache.spark.sql.execution.ui.SparkListener"
_EXCLUDED_EVENTS = [
    *[f"SparkListener{name}" for name in ("TaskStart", "TaskEnd", "JobStart")],
    *[
        f"{_SQL_EVENT_PREFIX}{name}"
        for name in ("SQLAdaptiveExecutionUpdate", "DriverAccumUpdates")
    ],
]


def event_log_settings(log_dir: Path) -> dict[str, str]:
    """Return the Spark settings for writing an event log that ``EventLog`` can tail."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": log_dir.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(_EXCLUDED_EVENTS),
        "spark.sql.ui.explainMode": "simple",
    }


@dataclass
class Work:
    """Node names from all executed plans, with total shuffle and output row counts."""

    steps: set[str] = field(default_factory=set)
    shuffled: int = 0
    written: int = 0


class EventLog:
    """Tails the Spark event log and aggregates metrics by job tag."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        log_dir = Path(spark.conf.get("spark.eventLog.dir").removeprefix("file://"))
        self._path = log_dir / f"{self._context.applicationId}.inprogress"
        self._offset, self._lock = 0, Lock()
        self._by_tag: dict[str, Work] = {}
        self._by_stage: dict[int, list[Work]] = {}

    @contextmanager
    def watch(self) -> Iterator[Work]:
        """Yield metrics for jobs run by this thread and its child threads, populated on exit."""
        self._context.addJobTag(tag := uuid.uuid4().hex)
        try:
            yield self._by_tag.setdefault(tag, Work())
        finally:
            self._context.removeJobTag(tag)
        self._context._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        with self._lock, self._path.open("rb") as log:
            log.seek(self._offset)
            while (line := log.readline()).endswith(b"\n"):
                self._offset += len(line)
                self._credit(json.loads(line))

    def _credit(self, event: dict) -> None:
        if event["Event"] == f"{_SQL_EVENT_PREFIX}SQLExecutionStart":
            for metrics in self._tagged(event["jobTags"]):
                metrics.steps.update(_iter_plan_nodes(event["sparkPlanInfo"]))
        elif event["Event"] == "SparkListenerStageSubmitted":
            tags = event["Properties"].get("spark.job.tags", "").split(",")
            self._by_stage[event["Stage Info"]["Stage ID"]] = self._tagged(tags)
        elif event["Event"] == "SparkListenerStageCompleted":
            stage = event["Stage Info"]
            totals = {acc["Name"]: acc.get("Value") for acc in stage["Accumulables"]}
            for metrics in self._by_stage.pop(stage["Stage ID"], []):
                metrics.shuffled += totals.get(
                    "internal.metrics.shuffle.write.recordsWritten", 0
                )
                metrics.written += totals.get(
                    "internal.metrics.output.recordsWritten", 0
                )

    def _tagged(self, tags: list[str]) -> list[Work]:
        return [self._by_tag[tag] for tag in tags if tag in self._by_tag]


def _iter_plan_nodes(plan: dict) -> Iterator[str]:
    yield plan["nodeName"]
    for child in plan["children"]:
        yield from _iter_plan_nodes(child)

"""Fixtures for the shared Spark session, warehouses, data directories and query runs."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from loadbay.session import build_session
from loadbay.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.compare import connect
from tests.events import EventLog, event_log_settings
from tests.runs import CLUSTER_SETTINGS, Run

MAX_CONCURRENT_RUNS = 5
# The JVM's optimizing JIT compiler costs more than it saves on thousands of short queries.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"


def pytest_collection_modifyitems(items):
    """Schedule tests that wait on a background query last, so other tests run in the meantime."""
    items.sort(key=lambda item: "run" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "loadbay-tests",
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            **event_log_settings(tmp_path_factory.mktemp("events")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def event_log(spark):
    return EventLog(spark)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of a test."""
    original_settings = {}

    def override_settings(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings):
    settings(CLUSTER_SETTINGS)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", autouse=True)
def started_runs(request, spark, event_log):
    """Start the background query runs that the selected tests need.

    Edge-case runs use cluster settings and a DST time zone, which must not affect any result.
    """
    cluster_session = spark.newSession()
    for key, value in {
        **CLUSTER_SETTINGS,
        "spark.sql.session.timeZone": "America/Havana",
    }.items():
        cluster_session.conf.set(key, value)
    items = [item for item in request.session.items if "run" in item.fixturenames]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_RUNS)
    yield {
        (query, dataset): pool.submit(
            Run.of,
            query,
            cluster_session if dataset == "awkward" else spark.newSession(),
            request.getfixturevalue(f"{dataset}_dir"),
            event_log,
        )
        for query, dataset in dict.fromkeys(
            item.callspec.params["run"] for item in items
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs):
    return started_runs[request.param].result()


@pytest.fixture
def database(run):
    """Yield a DuckDB connection with views over the query run's input tables."""
    with connect(run.data_dir) as connection:
        yield connection

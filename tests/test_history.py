"""Check SCD Type 2 customer history and as-of joins against a record-by-record log replay."""

import random
from datetime import datetime, timedelta

import pytest

from loadbay.operators.changelog import ChangeLogLayout
from loadbay.operators.history import join_version_as_of, build_version_history
from tests.builders import create_df
from tests.compare import assert_rows

LOG_LAYOUT = ChangeLogLayout("key", ["town"], "position", "operation", "time")
START = datetime(2020, 7, 1)
BASE_ROWS = [(1, 0), (2, None), (3, 7)]
VERSION_SCHEMA = "key int, version_no int, town int, valid_from timestamp_ntz, valid_to timestamp_ntz"

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def records():
    """Generate changes skewed towards key 1, with midnight timestamps, ties and duplicates."""
    rng = random.Random(1)
    changes = [
        (
            START + timedelta(hours=8 * rng.randrange(300)),
            position,
            rng.choice([1, 1, 1, 1, 2, 4]),
            rng.choice("IUUUD"),
            rng.choice([None, 0, 1, 2]),
        )
        for position in range(400)
    ]
    return changes + changes[::9]


@pytest.fixture(scope="module")
def versions(records):
    versions_by_key = {key: [[key, 1, town, None, None]] for key, town in BASE_ROWS}
    for event_time, _, key, operation, town in sorted(
        set(records), key=lambda record: record[:2]
    ):
        key_versions = versions_by_key.setdefault(key, [])
        current = (
            key_versions[-1] if key_versions and key_versions[-1][4] is None else None
        )
        if current and operation != "D" and current[2] == town:
            continue
        if current:
            current[4] = event_time
        if operation != "D":
            key_versions.append([key, len(key_versions) + 1, town, event_time, None])
    return [
        version for key_versions in versions_by_key.values() for version in key_versions
    ]


def test_version_history_matches_log_replay(spark, records, versions):
    schema = "time timestamp_ntz, position bigint, key int, operation string, town int"
    base_df = create_df(spark, "key int, town int", BASE_ROWS)
    log_df = create_df(spark, schema, records)
    assert_rows(build_version_history(base_df, log_df, LOG_LAYOUT), versions)


def test_as_of_join_returns_version_valid_at_start_of_day(spark, versions):
    def get_version_as_of(key, ts):
        for version_key, version_no, _, valid_from, valid_to in versions:
            if version_key == key and (valid_from or datetime.min) <= ts < (
                valid_to or datetime.max
            ):
                return version_no
        return None

    day_starts = [START + timedelta(days=offset) for offset in range(-2, 103)]
    keys = [None, *range(6)]
    expected = [
        (key, ts.date(), get_version_as_of(key, ts))
        for key in keys
        for ts in day_starts
    ]
    input_df = create_df(spark, "key int, day date", [row[:2] for row in expected])
    history_df = create_df(spark, VERSION_SCHEMA, versions)
    assert_rows(
        join_version_as_of(input_df, history_df, "key", "day", ["version_no"]), expected
    )

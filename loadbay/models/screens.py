"""Infer data quality screens from existing warehouse data and run them on new feeds.

Columns that are rarely null get a null screen, and measures and dates get a range screen. Any other
column gets a value screen (an allowlist of any size) if new rows are unlikely to contain unseen
values. Otherwise, a string column gets a pattern screen if unseen formats are unlikely. Loaded data
also contains errors, so each screen records its baseline failure rate, and a feed raises an alert
only if its failure rate is significantly higher.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat_ws,
    count_if,
    expr,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from loadbay.concurrency import run_concurrently
from loadbay.functions.text import as_text, shape_of
from loadbay.operators.counts import union_all
from loadbay.operators.joins import lookup
from loadbay.operators.quantiles import rank_values, value_at_rank
from loadbay.operators.screens import Screen, failures, null_screen, range_screen
from loadbay.operators.sketches import (
    distinct_count,
    compute_sketch_estimates,
    value_count,
)
from loadbay.sources.scratch import materialize
from loadbay.sources.tables import empty_table, small_table

NULL = "null"
VALUE = "value"
PATTERN = "pattern"
RANGE = "range"
NONE = "none"

RULE_COLUMNS = {
    "column_name": "string",
    "kind": "string",
    "demand": "string",
    "low": "double",
    "high": "double",
    "loaded_rows": "bigint",
    "loaded_failures": "bigint",
}
RESULT_COLUMNS = {
    "column_name": "string",
    "screen": "string",
    "rule": "string",
    "loaded_share": "double",
    "n_rows": "bigint",
    "n_failed": "bigint",
    "failed_share": "double",
    "example": "string",
    "alert": "boolean",
}

# A column with fewer non-null loaded values than this is reported as not learned.
MIN_VALUES = 30
MAX_NULL_SHARE = 0.05
# An allowlist is learned if items seen only once make up at most this fraction of the values. That
# fraction is the Good-Turing estimate of how often a valid new row has an unseen item (Good, 1953).
MAX_UNSEEN_SHARE = 0.02
# An item is treated as an error if its count is below this fraction of the mean item count.
MIN_RELATIVE_COUNT = 0.02
# A range spans these percentiles, extended on each side by this fraction of its width.
RANGE_PERCENTILES, RANGE_MARGIN = (1, 99), 0.25
# Alert when the failure rate is more than this many standard errors above the baseline.
ALERT_SIGMAS = 4

_RULE = ["column_name", "kind"]
_ITEMS = dict.fromkeys([*_RULE, "item", "example"], "string")
_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class Rule:
    """The stored form of a learned screen, with its baseline row and failure counts.

    A range without ``high`` is an open-ended date range starting at ``low`` days since the epoch.
    """

    column_name: str
    kind: str
    demand: str
    low: float | None = None
    high: float | None = None
    loaded_rows: int = 0
    loaded_failures: int = 0

    def screen(self, name: str) -> Screen:
        """Build the ``Screen`` for a null or range rule."""
        value = col(self.column_name)
        if self.kind == NULL:
            return null_screen(name, value)
        if self.high is None:
            return Screen(name, unix_date(value) < self.low, value)
        return range_screen(name, value, self.low, self.high)

    def is_alarmed_by(self, n_failed: int, n_rows: int) -> bool:
        """Return whether a feed's failure rate exceeds the baseline in a two-proportion z-test."""
        if n_rows == 0 or self.loaded_rows == 0:
            return False
        pooled_rate = (self.loaded_failures + n_failed) / (self.loaded_rows + n_rows)
        std_error = math.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / self.loaded_rows + 1 / n_rows)
        )
        return (
            n_failed / n_rows - self.loaded_failures / self.loaded_rows
            > ALERT_SIGMAS * std_error
        )


@dataclass(frozen=True)
class LearnedScreens:
    """A rules table with a few rows per column, and the allowlist of values and formats."""

    rules: DataFrame
    allowed: DataFrame


def learn_screens(loaded: DataFrame, measures: Collection[str]) -> LearnedScreens:
    """Learn screens for all columns. A column with no screen gets a 'none' rule with the reason."""
    dtypes = dict(loaded.dtypes)
    n_rows, n_values, n_distinct = _get_column_counts(loaded)
    eligible_columns = [name for name in dtypes if n_values[name] >= MIN_VALUES]
    range_columns = [
        name for name in eligible_columns if name in measures or dtypes[name] == "date"
    ]
    other_columns = [name for name in eligible_columns if name not in range_columns]
    # If two thirds of the values are distinct, at least a third occur once, so skip counting them.
    allowlist_keys = [
        (name, VALUE)
        for name in other_columns
        if 3 * n_distinct[name] < 2 * n_values[name]
    ]
    allowlist_keys += [
        (name, PATTERN) for name in other_columns if dtypes[name] == "string"
    ]
    (rules, allowlist), range_rules = run_concurrently(
        loaded.sparkSession,
        lambda: _learn_allowlist_rules(loaded, allowlist_keys),
        lambda: _with_failure_counts(
            loaded, list(_learn_range_rules(loaded, range_columns))
        ),
    )
    rules += range_rules
    for name in eligible_columns:
        if (n_nulls := n_rows - n_values[name]) <= MAX_NULL_SHARE * n_rows:
            rules.append(Rule(name, NULL, "not null", loaded_failures=n_nulls))
    for name in dtypes.keys() - {rule.column_name for rule in rules}:
        reason = (
            "no regularity"
            if name in eligible_columns
            else f"only {n_values[name]} loaded values"
        )
        rules.append(Rule(name, NONE, f"not learned: {reason}"))
    rule_rows = [asdict(replace(rule, loaded_rows=n_rows)) for rule in rules]
    return LearnedScreens(
        small_table(loaded.sparkSession, rule_rows, RULE_COLUMNS), allowlist
    )


def run_screens(feed: DataFrame, screens: LearnedScreens) -> DataFrame:
    """Return one row per rule with the feed's failure rate, a failing example and an alert flag."""
    n_rows = feed.count()
    rules = [Rule(*row) for row in screens.rules.collect()]
    results = [
        {
            "column_name": rule.column_name,
            "screen": rule.kind,
            "rule": rule.demand,
            "loaded_share": (
                rule.loaded_failures / rule.loaded_rows if rule.loaded_rows else None
            ),
            "n_rows": n_rows,
            "n_failed": n_failed,
            "failed_share": n_failed / n_rows if n_rows else None,
            "example": example,
            "alert": rule.is_alarmed_by(n_failed, n_rows),
        }
        for rule, n_failed, example in _count_rule_failures(
            feed, rules, screens.allowed
        )
    ]
    return small_table(feed.sparkSession, results, RESULT_COLUMNS)


def _get_column_counts(df: DataFrame) -> tuple[int, dict[str, int], dict[str, int]]:
    """Return the row count and each column's non-null and approximate distinct counts."""
    sketches = {"rows": value_count(lit(1))}
    for name in df.columns:
        sketches[f"values {name}"] = value_count(col(name))
        sketches[f"distinct {name}"] = distinct_count(col(name))
    estimates = compute_sketch_estimates(df, sketches).first() or dict.fromkeys(
        sketches, 0
    )
    n_values, n_distinct = (
        {name: estimates[f"{metric} {name}"] for name in df.columns}
        for metric in ("values", "distinct")
    )
    return estimates["rows"], n_values, n_distinct


def _unpivot_rule_items(
    df: DataFrame, allowlist_keys: Sequence[tuple[str, str]]
) -> DataFrame:
    """Unpivot non-null values into rows with the value (``example``) and its allowlist ``item``."""
    if not allowlist_keys:
        return empty_table(df.sparkSession, _ITEMS)

    def build_item_struct(name: str, kind: str) -> Column:
        text = as_text(col(name))
        fields = [lit(name), lit(kind), text if kind == VALUE else shape_of(text), text]
        return struct(*[field.alias(column) for field, column in zip(fields, _ITEMS)])

    return df.select(
        inline(array(*[build_item_struct(*key) for key in allowlist_keys]))
    ).dropna()


def _learn_allowlist_rules(
    loaded: DataFrame, allowlist_keys: Sequence[tuple[str, str]]
) -> tuple[list[Rule], DataFrame]:
    """Learn the value and pattern rules and return them with their allowlist.

    A loaded row counts as a failure if its item is not allowed or appears only in that row.
    """
    counts = materialize(
        _unpivot_rule_items(loaded, allowlist_keys).groupBy(*_RULE, "item").count()
    )
    n = col("count")
    means = counts.groupBy(*_RULE).agg(avg(n).alias("mean"))
    is_frequent = n >= MIN_RELATIVE_COUNT * col("mean")
    # Safe to broadcast: there is only one mean per column and rule kind.
    item_stats = lookup(counts, broadcast(means), _RULE)
    accepted_rule_stats = (
        item_stats.groupBy(*_RULE)
        .agg(
            count_if(is_frequent).alias("n_allowed"),
            F.sum(when(is_frequent & (n > 1), 0).otherwise(n)).alias("n_failing"),
            (count_if(n == 1) / F.sum(n)).alias("unseen"),
        )
        .where(col("unseen") <= MAX_UNSEEN_SHARE)
    )
    # Known values imply known formats, so a value rule overrides a pattern rule.
    rules = {
        name: Rule(
            name, kind, f"one of {n_allowed} loaded {kind}s", loaded_failures=n_failing
        )
        for name, kind, n_allowed, n_failing, _ in sorted(accepted_rule_stats.collect())
    }
    is_selected = concat_ws(" ", *_RULE).isin(
        [_get_rule_name(rule) for rule in rules.values()]
    )
    return list(rules.values()), item_stats.where(is_frequent & is_selected).select(
        *_RULE, "item"
    )


def _learn_range_rules(loaded: DataFrame, columns: Sequence[str]) -> Iterator[Rule]:
    """Yield range rules from exact percentiles, so each accepts the values it was derived from."""
    if not columns:
        return
    date_columns = {name for name, dtype in loaded.dtypes if dtype == "date"}
    numeric_exprs = [
        (unix_date if name in date_columns else col)(name).cast("double")
        for name in columns
    ]
    values = (
        loaded.select(*numeric_exprs)
        .toDF(*columns)
        .unpivot([], columns, "column_name", "value")
    )
    counts = values.dropna().groupBy(*values.columns).agg(F.count("*").alias("n"))
    percentile_exprs = [
        value_at_rank("value", expr(f"(n_values * {p} + 99) div 100"))
        for p in RANGE_PERCENTILES
    ]
    percentiles = (
        rank_values(counts, ["column_name"], "value")
        .groupBy("column_name")
        .agg(*percentile_exprs)
    )
    for name, p_low, p_high in percentiles.collect():
        margin = RANGE_MARGIN * (p_high - p_low)
        if name in date_columns:
            min_epoch_day = max(math.floor(p_low - margin), (date.min - _EPOCH).days)
            yield Rule(
                name,
                RANGE,
                f"from {_EPOCH + timedelta(min_epoch_day)}",
                float(min_epoch_day),
            )
            continue
        # Clamp at zero so that the margin never extends a single-signed measure to the other sign.
        low = max(p_low - margin, 0.0) if p_low >= 0 else p_low - margin
        high = min(p_high + margin, 0.0) if p_high <= 0 else p_high + margin
        yield Rule(name, RANGE, f"{low:.12g} to {high:.12g}", low, high)


def _with_failure_counts(loaded: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    empty_allowlist = empty_table(loaded.sparkSession, _ITEMS)
    return [
        replace(rule, loaded_failures=n)
        for rule, n, _ in _count_rule_failures(loaded, rules, empty_allowlist)
    ]


def _count_rule_failures(
    df: DataFrame, rules: Sequence[Rule], allowlist: DataFrame
) -> list[tuple[Rule, int, str | None]]:
    """Return each rule with its failing row count and minimum failing value."""
    allowlist_keys = [
        (rule.column_name, rule.kind) for rule in rules if rule.kind in (VALUE, PATTERN)
    ]
    counts = (
        _unpivot_rule_items(df, allowlist_keys)
        .groupBy(*_RULE, "item")
        .agg(F.min("example").alias("bad_value"), F.count("*").alias("n"))
    )
    disallowed = counts.join(allowlist, [*_RULE, "item"], "left_anti")
    failure_dfs = [
        disallowed.select(concat_ws(" ", *_RULE).alias("screen"), "bad_value", "n")
    ]
    if screens := [
        rule.screen(_get_rule_name(rule))
        for rule in rules
        if rule.kind in (NULL, RANGE)
    ]:
        failure_dfs.append(failures(df, screens, []).withColumn("n", lit(1)))
    totals = (
        union_all(failure_dfs).groupBy("screen").agg(F.sum("n"), F.min("bad_value"))
    )
    failures_by_rule = {
        name: (count, example) for name, count, example in totals.collect()
    }
    return [
        (rule, *failures_by_rule.get(_get_rule_name(rule), (0, None))) for rule in rules
    ]


def _get_rule_name(rule: Rule) -> str:
    return f"{rule.column_name} {rule.kind}"

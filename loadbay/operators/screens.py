"""Data quality screens and constraint checks, all evaluated in a single pass over a table."""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    col,
    count_if,
    expr,
    inline,
    isnull,
    length,
    lit,
    shiftleft,
    struct,
    unix_date,
    when,
)

from loadbay.functions.numbers import total
from loadbay.functions.parsing import full_match
from loadbay.functions.text import as_text, concat_matching_names
from loadbay.operators.membership import count_keys

# An audit key packs a date (23 bits including the sign) and one bit per screen.
MAX_SCREENS_IN_KEY = 40


@dataclass(frozen=True)
class Screen:
    """A named data quality check with a failure condition and the value to report on failure."""

    name: str
    fails: Column
    value: Column


def null_screen(name: str, value: Column) -> Screen:
    """Build a screen that flags null values."""
    return Screen(name, value.isNull(), value)


def value_screen(name: str, value: Column, allowed: Collection) -> Screen:
    """Build a screen that flags non-null values outside the allowed set."""
    return Screen(name, ~value.isin(*allowed), value)


def pattern_screen(
    name: str, text: Column, pattern: str, shown: Column | None = None
) -> Screen:
    """Build a screen that flags text that is null or does not fully match a regular expression."""
    is_invalid = text.isNull() | ~full_match(text, pattern)
    return Screen(name, is_invalid, text if shown is None else shown)


def range_screen(name: str, value: Column, low, high) -> Screen:
    """Build a screen that flags non-null values outside an inclusive range."""
    return Screen(name, ~value.between(low, high), value)


def evaluate_screens(screens: Sequence[Screen]) -> Column:
    """Return one array element per screen: ``screen`` and ``bad_value`` on failure, else null."""
    error_events = [
        when(
            screen.fails,
            struct(
                lit(screen.name).alias("screen"),
                as_text(screen.value).alias("bad_value"),
            ),
        )
        for screen in screens
    ]
    return array(*error_events)


def failures(
    df: DataFrame, screens: Sequence[Screen], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols``, ``screen`` and ``bad_value`` for each input row and failed screen."""
    return df.select(*keep_cols, inline(evaluate_screens(screens))).where(
        "screen IS NOT NULL"
    )


def audit_key(screens: Sequence[Screen], batch_date_col: str) -> Column:
    """Encode a row's batch date and failed screens as an audit dimension key.

    The key is bit-packed, so fact rows derive it without a join or shuffle, and it is stable
    across runs that use the same screens.
    """
    epoch_day = unix_date(batch_date_col).cast("bigint")
    return shiftleft(epoch_day, len(screens)) + _encode_failure_bitmask(screens)


def build_audit_dimension(
    facts_df: DataFrame, screens: Sequence[Screen], key: str, batch_date_col: str
) -> DataFrame:
    """Return one row per ``audit_key`` in use, with its decoded outcome and fact row count."""
    outcomes = facts_df.groupBy(key, batch_date_col).agg(expr("count(*) AS n_facts"))
    return outcomes.select(
        key,
        batch_date_col,
        concat_matching_names(_decode_failure_bitmask(screens, col(key))).alias(
            "failed_screens"
        ),
        bit_count(col(key).bitwiseAND(2 ** len(screens) - 1)).alias("n_errors"),
        "n_facts",
    )


def build_scorecard(
    df: DataFrame, screens: Sequence[Screen], by: Sequence[str]
) -> DataFrame:
    """Count rows, failing rows and errors per group, and find the screen that fails most often."""
    failure_flags = _decode_failure_bitmask(screens, col("_bits"))
    screen_sort_keys = [
        struct((-count_if(has_failed)).alias("minus_count"), lit(name).alias("screen"))
        for name, has_failed in failure_flags.items()
    ]
    summary_df = (
        df.select(*by, _encode_failure_bitmask(screens).alias("_bits"))
        .groupBy(*by)
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(_bits != 0) AS n_failing"),
            expr("sum(bit_count(_bits)) AS n_errors"),
            array_min(array(*screen_sort_keys)).alias("_worst"),
        )
    )
    return summary_df.selectExpr(
        "* EXCEPT (_worst)",
        "n_failing / n_rows AS failing_share",
        "IF(n_errors > 0, _worst.screen, NULL) AS worst_screen",
    )


def check_constraints(
    df: DataFrame,
    not_null: Sequence[str] = (),
    unique: Sequence[str] = (),
    max_length: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return ``rule``, ``column_name``, ``n_rows`` and ``n_violations`` for each constraint.

    ``unique`` counts duplicates beyond the first occurrence of each non-null value, and is the
    only check that requires a shuffle.
    """
    rule_counts = {("not_null", name): count_if(isnull(name)) for name in not_null}
    rule_counts |= {("unique", name): F.count(name) for name in unique}
    for name, limit in (max_length or {}).items():
        rule_counts["max_length", name] = count_if(length(name) > limit)
    agg_exprs = [
        count.alias(f"{rule}:{name}") for (rule, name), count in rule_counts.items()
    ]
    counts = df.agg(expr("count(*) AS n_rows"), *agg_exprs)
    for name in unique:
        negated_distinct = count_keys(df, name).select(
            (-col("n_keys")).alias(f"unique:{name}")
        )
        counts = counts.unionByName(negated_distinct, allowMissingColumns=True)
    checks = [
        struct(
            lit(rule).alias("rule"),
            lit(name).alias("column_name"),
            total("n_rows").alias("n_rows"),
            total(f"{rule}:{name}").alias("n_violations"),
        )
        for rule, name in rule_counts
    ]
    return counts.agg(array(*checks).alias("checks")).select(inline("checks"))


def _encode_failure_bitmask(screens: Sequence[Screen]) -> Column:
    """Return a bitmask with one bit set for each failed screen."""
    if len(screens) > MAX_SCREENS_IN_KEY:
        raise ValueError(f"an outcome can record at most {MAX_SCREENS_IN_KEY} screens")
    bits = [
        when(screen.fails, 2**bit).otherwise(0) for bit, screen in enumerate(screens)
    ]
    return reduce(operator.add, bits).cast("bigint")


def _decode_failure_bitmask(
    screens: Sequence[Screen], bitmask: Column
) -> dict[str, Column]:
    """Decode a bitmask into a failure flag per screen, sorted by screen name."""
    flags = {
        screen.name: bitmask.bitwiseAND(2**bit) != 0
        for bit, screen in enumerate(screens)
    }
    return {name: flags[name] for name in sorted(flags)}

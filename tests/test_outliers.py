"""Tests for sigma limits and iterative sigma clipping, checked against exact integer arithmetic."""

import math
import random
from decimal import Decimal
from statistics import fmean, pstdev

import pytest
from pyspark.sql.functions import col, lit

from loadbay.functions.spread import exact_sums, spread
from loadbay.operators.outliers import (
    iterative_sigma_clip,
    group_mean_stddev,
    compute_sigma_limits,
)
from tests.builders import create_df
from tests.compare import assert_rows, collect_sorted_rows

MAX_PRICE = 10**15 - 1


def compute_outlier_bounds(values, sigmas=3):
    n, total = len(values), sum(values)
    scaled_margin = math.isqrt(
        sigmas**2 * (n * sum(value**2 for value in values) - total**2)
    )
    return max(0, -((scaled_margin - total) // n)), (total + scaled_margin) // n


def remove_outliers(values):
    lower, upper = compute_outlier_bounds(values)
    return [value for value in values if lower <= value <= upper]


def make_grouped_df(spark, groups, data_type, convert=int):
    rows = [
        (key, convert(value)) for key, values in enumerate(groups) for value in values
    ]
    return create_df(spark, f"key int, value {data_type}", [*rows, (None, convert(5))])


def thousandths(units):
    return Decimal(units).scaleb(-3)


def test_sigma_limits_are_exact_including_boundary_values(spark):
    rng = random.Random(1)

    def random_value():
        return rng.randint(-3, 10 ** rng.randint(1, 14))

    boundary_groups = [[random_value()] * 9 + [random_value()] for _ in range(150)]
    random_groups = [
        [random_value() for _ in range(rng.randint(1, 40))] for _ in range(150)
    ]
    extreme_groups = [
        [MAX_PRICE] * 9 + [MAX_PRICE - 1],
        [0] * 9 + [MAX_PRICE],
        [7] * 30,
    ]
    groups = boundary_groups + random_groups + extreme_groups
    limits_df = compute_sigma_limits(
        make_grouped_df(spark, groups, "decimal(15,3)", thousandths), "key", ["value"]
    )
    expected = [
        (key, len(values), *map(thousandths, compute_outlier_bounds(values)))
        for key, values in enumerate(groups)
    ]
    assert_rows(limits_df, expected)


def test_stddev_is_zero_for_constant_values_of_any_magnitude(spark):
    df = make_grouped_df(
        spark, [[MAX_PRICE] * 20_000, [1] * 3], "decimal(15,3)", thousandths
    )
    assert {
        row[-1] for row in collect_sorted_rows(group_mean_stddev(df, "key", ["value"]))
    } == {0.0}


@pytest.mark.parametrize("count", [7 * 10**8, 10**15])
def test_stddev_is_exact_for_large_counts(spark, count):
    price = 987_654_321_987_653
    df = make_grouped_df(
        spark, [[price], [price, price + 2], [-price], [2**32 - 1, 2**32 + 1]], "bigint"
    )
    sums_df = df.groupBy("key").agg(exact_sums(col("value"), lit(count)).alias("sums"))
    stddevs = collect_sorted_rows(sums_df.select("key", spread(col("sums")).stddev))
    assert stddevs == [(None, 0.0), (0, 0.0), (1, 1.0), (2, 0.0), (3, 1.0)]


def test_sigma_limits_keep_double_precision_on_decimal_overflow(spark):
    values = [0, 10**18] * 200
    (limits,) = collect_sorted_rows(
        compute_sigma_limits(
            make_grouped_df(spark, [values], "bigint"), "key", ["value"]
        )
    )
    assert limits[2:] == pytest.approx(compute_outlier_bounds(values), rel=1e-12)


def test_sigma_limits_reject_double_measure(spark):
    with pytest.raises(TypeError):
        compute_sigma_limits(
            make_grouped_df(spark, [[1]], "double", float), "key", ["value"]
        )


def test_sigma_clipping_iterates_until_convergence(spark):
    groups = [
        [1] * 30 + [4**power for power in range(1, 9)],
        [1] * 9 + [11],
        [-1, -2],
        [-5, *range(100), 900, 900],
    ]
    expected = []
    for key, values in enumerate(groups):
        iterations, inliers = 0, values
        while inliers and (remaining := remove_outliers(inliers)) != inliers:
            iterations, inliers = iterations + 1, remaining
        statistics = (fmean(inliers), pstdev(inliers)) if inliers else (None, None)
        expected.append(
            (key, iterations, len(values) - len(inliers), len(inliers), *statistics)
        )
    assert expected[0][1] > 5
    assert_rows(
        iterative_sigma_clip(make_grouped_df(spark, groups, "int"), "key", "value"),
        expected,
    )

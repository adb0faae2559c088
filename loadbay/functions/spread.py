"""Numerically stable mean, population standard deviation and sigma bounds for integers.

Given nine equal values and one outlier, the outlier lies exactly on the three-sigma bound, where a
floating-point result depends on row order. To avoid this, values are summed as exact decimals and
each bound is resolved with integer arithmetic.

Sums of squared 64-bit values would quickly overflow 38 digits. Each value is therefore split into
high and low halves, whose products can be summed over any number of rows, and the sums are centred
on the mean before the halves are recombined. Any result that still overflows a decimal is far from
0 and is accurate to double precision.

``exact_sums`` aggregates the values, ``spread`` derives statistics from the sums, and ``bounds``
derives limits from the statistics. The last two run once per group, not per row.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    rint,
    shiftright,
    sqrt,
    struct,
    try_add,
    try_multiply,
    when,
)

from loadbay.functions.logic import eval_without_codegen

EXACT_DECIMAL_TYPE = "decimal(38,0)"

_HALF_BITS = 32
_HALVES = ("high", "low")
_PRODUCTS = (("high", "high"), ("high", "low"), ("low", "low"))


def exact_sums(
    value: Column, weight: Column | None = None, window: WindowSpec | None = None
) -> Column:
    """Compute the count and sums over a group or window, counting each value ``weight`` times."""
    halves = _split_halves(value.cast("bigint"))
    terms = {"n": when(value.isNotNull(), 1), **halves}
    terms |= {
        f"{left}_{right}": halves[left] * halves[right] for left, right in _PRODUCTS
    }

    def sum_term(term: Column) -> Column:
        total = F.sum(term if weight is None else term * weight)
        return total if window is None else total.over(window)

    return struct(*[sum_term(term).alias(name) for name, term in terms.items()])


def spread(sums: Column) -> Column:
    """Return a struct with ``n``, ``mean`` and ``stddev``, all null if there were no values.

    The sums are first centred on ``centre``, the integer nearest the mean. ``excess`` is the sum of
    deviations from it and ``scatter`` is the sum of squared deviations. Identical values therefore
    have a standard deviation of exactly 0.
    """
    n = sums["n"]
    total = sums["high"] * 2**_HALF_BITS + sums["low"]
    mean = total.cast("double") / n

    def centre_sums(centre: Column) -> Column:
        offsets = _split_halves(centre)
        residuals = {half: sums[half] - offsets[half] * n for half in _HALVES}
        products = [
            sums[f"{left}_{right}"]
            - offsets[left] * sums[right]
            - offsets[right] * residuals[left]
            for left, right in _PRODUCTS
        ]
        deviation_sum = (
            (total - centre.cast(EXACT_DECIMAL_TYPE) * n).cast("bigint").alias("excess")
        )
        return struct(
            centre.alias("centre"), deviation_sum, array(*products).alias("products")
        )

    def compute_stats(centred: Column) -> Column:
        sum_sq, approx_sum_sq = (
            _combine_sum_of_squares(centred["products"], data_type)
            for data_type in (EXACT_DECIMAL_TYPE, "double")
        )
        variance = coalesce(sum_sq.cast("double"), approx_sum_sq) / n - F.pow(
            centred["excess"] / n, 2
        )
        return struct(
            n.alias("n"),
            mean.alias("mean"),
            sqrt(variance).alias("stddev"),
            centred["centre"].alias("centre"),
            centred["excess"].alias("excess"),
            sum_sq.alias("scatter"),
        )

    return eval_without_codegen(
        eval_without_codegen(rint(mean).cast("bigint"), centre_sums), compute_stats
    )


def bounds(stats: Column, sigmas: int) -> Column:
    """Return the inclusive integer sigma bounds, ``low`` and ``high``, for a ``spread`` result."""
    n, deviation_sum = stats["n"], stats["excess"]
    # The variance and the squared deviation below are both scaled by n² to keep them integers.
    variance = (
        try_multiply(stats["scatter"], n)
        - deviation_sum.cast(EXACT_DECIMAL_TYPE) * deviation_sum
    )
    max_sq_deviation = try_multiply(variance, lit(sigmas**2))

    def compute_bound(direction: int) -> Column:
        offset = deviation_sum / n + stats["stddev"] * (direction * sigmas)
        nearest = rint(offset).cast("bigint")
        deviation = nearest.cast(EXACT_DECIMAL_TYPE) * n - deviation_sum
        is_outside = coalesce(
            try_multiply(deviation, deviation) > max_sq_deviation,
            (nearest - offset) * direction > 0,
        )
        return stats["centre"] + nearest - is_outside.cast("int") * direction

    return struct(compute_bound(-1).alias("low"), compute_bound(1).alias("high"))


def _split_halves(value: Column) -> dict[str, Column]:
    parts = shiftright(value, _HALF_BITS), value.bitwiseAND(2**_HALF_BITS - 1)
    return {half: part.cast(EXACT_DECIMAL_TYPE) for half, part in zip(_HALVES, parts)}


def _combine_sum_of_squares(products: Column, data_type: str) -> Column:
    """Combine the summed partial products into a sum of squares; null on decimal overflow."""
    high, cross, low = (
        products[index].cast(data_type) for index in range(len(_PRODUCTS))
    )
    radix = lit(2**_HALF_BITS)
    return try_add(
        try_multiply(try_add(try_multiply(high, radix), cross * 2), radix), low
    )

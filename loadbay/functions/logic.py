"""Helpers to combine conditions and avoid recomputing expensive expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression so it is not inlined into filters. The value is unchanged.

    The optimizer inlines a regular column's expression into every downstream filter. That doubles
    the work and can make the generated code too large to compile. Generators are never inlined.
    """
    return explode(array(value))


def eval_without_codegen(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply a large expression to a value, avoiding optimizer inlining and code generation.

    The expression is interpreted. Use it on one row per group, where compiling would take longer.
    """
    return transform(array(value), func)[0]

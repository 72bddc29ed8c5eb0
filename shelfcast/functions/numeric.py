"""Numeric expressions that handle degenerate input without raising, even in ANSI mode."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    covar_pop,
    from_json,
    lit,
    size,
    stddev_pop,
    try_divide,
    when,
)

# Smaller differences are floating-point noise caused by summation order.
TOLERANCE = 1e-9


def safe_divide(numerator: Column, denominator: Column, above: float = 0.0) -> Column:
    """Return the quotient if the denominator exceeds ``above``, otherwise null."""
    return when(denominator > above, try_divide(numerator, denominator))


def differs(left: Column, right: Column) -> Column:
    """Check whether two numbers differ by more than ``TOLERANCE``, or exactly one of them is null."""
    return coalesce(F.abs(left - right) > TOLERANCE, left.isNull() != right.isNull())


def correlation(x: Column, y: Column) -> Column:
    """Aggregate two non-null columns to their Pearson correlation; null if either is constant (``corr`` raises)."""
    both_vary = (F.max(x) - F.min(x) >= TOLERANCE) & (F.max(y) - F.min(y) >= TOLERANCE)
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def array_mean(values: Column) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""
    non_null = array_compact(values)
    return try_divide(
        aggregate(non_null, lit(0.0), lambda acc, x: acc + x), size(non_null)
    )


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal as a single expression, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")

"""Forecast error metrics as aggregate expressions, usable in any ``agg`` and computed in one pass.

Ratios are fractions. A missing actual or forecast makes a metric NaN instead of being skipped, so that a model
cannot score better by failing to predict; use ``where`` to exclude rows explicitly. Metrics are null on empty input.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    greatest,
    isnan,
    lit,
    sqrt,
    try_divide,
    when,
)

DEMAND_FLOOR = 1e-9


def null_to_nan(value: Column) -> Column:
    """Replace null with NaN."""
    return coalesce(value, lit(math.nan))


def _masked_value(value: Column, where: Column | None) -> Column:
    return null_to_nan(value) if where is None else when(where, null_to_nan(value))


def _normalise_by_demand(error: Column, y: Column, where: Column | None) -> Column:
    demand = F.sum(_masked_value(F.abs(y), where))
    return when(demand == 0, math.nan).otherwise(
        try_divide(F.sum(_masked_value(error, where)), demand)
    )


def mae(y: Column, yhat: Column, where: Column | None = None) -> Column:
    """Compute the mean absolute error."""
    return avg(_masked_value(F.abs(yhat - y), where))


def rmse(y: Column, yhat: Column, where: Column | None = None) -> Column:
    """Compute the root mean squared error."""
    return sqrt(avg(_masked_value((yhat - y) * (yhat - y), where)))


def wmape(y: Column, yhat: Column, where: Column | None = None) -> Column:
    """Compute weighted MAPE: total absolute error over total absolute demand, or NaN if demand is zero."""
    return _normalise_by_demand(F.abs(yhat - y), y, where)


def mape(
    y: Column, yhat: Column, where: Column | None = None, floor: float = 1.0
) -> Column:
    """Compute the mean absolute percentage error. The denominator is at least ``floor``, so zero-demand days count."""
    return avg(_masked_value(F.abs(yhat - y) / greatest(F.abs(y), lit(floor)), where))


def bias(y: Column, yhat: Column, where: Column | None = None) -> Column:
    """Compute total signed error over total absolute demand: positive for over-forecasts, NaN if demand is zero."""
    return _normalise_by_demand(yhat - y, y, where)


METRICS = {"mae": mae, "rmse": rmse, "wmape": wmape, "mape": mape, "bias": bias}


def error_metrics(
    y: Column,
    yhat: Column,
    names: Iterable[str] = tuple(METRICS),
    where: Column | None = None,
) -> list[Column]:
    """Return the requested metrics (all five by default), each aliased to its name."""
    return [METRICS[name](y, yhat, where).alias(name) for name in names]


def floored_error_ratio(error: Column, y: Column) -> Column:
    """Divide total non-null error by the demand of all rows (at least ``DEMAND_FLOOR``); NaN if all errors are null."""
    return null_to_nan(F.sum(error) / greatest(F.sum(F.abs(y)), lit(DEMAND_FLOOR)))


def gate_wmape(y: Column, yhat: Column) -> Column:
    """Compute WMAPE for the quality gate, where errors against zero demand give a very large value instead of NaN."""
    return floored_error_ratio(null_to_nan(F.abs(yhat - y)), y)


def is_within_threshold(error: Column, threshold: float) -> Column:
    """Check whether an error is at most the threshold. A null or NaN error fails the check."""
    return coalesce(~isnan(error) & (error <= threshold), lit(False))

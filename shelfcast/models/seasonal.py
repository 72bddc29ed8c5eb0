"""Seasonal baseline: a per-series additive model with trend, weekly, yearly and holiday components.

The components follow Taylor and Letham, "Forecasting at Scale" (2018): a piecewise-linear trend, Fourier terms for
yearly seasonality and one effect per holiday. They are fitted by closed-form ridge regression. Spark aggregates each
series into a single row with one array element per day, and models are fitted on Arrow batches of these rows.
"""

import logging
from collections.abc import Iterator, Mapping
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    nanvl,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
)

from shelfcast.operators.panel import drop_null_ids
from shelfcast.schema import HORIZON, MIN_HISTORY, SERIES_KEYS, SERIES_DAY_KEYS

log = logging.getLogger(__name__)

COMPONENTS = ["trend", "weekly", "yearly", "holiday_effect"]
INTERVAL_COLUMNS = ["yhat_lower", "yhat_upper"]
OUTPUT_COLUMNS = [*COMPONENTS, "yhat", *INTERVAL_COLUMNS]

DAYS_PER_YEAR = 365.25
YEARLY_ORDER = 10
COVERAGE = 0.8

# Trend changepoints as fractions of the history. None is near the end, where too few days would set the final slope.
CHANGEPOINTS = np.linspace(0.1, 0.8, 8)

# Ridge penalties, each roughly equivalent to observing no effect for that many days. The yearly penalty grows with
# the Fourier order, so half a year of history cannot cause large oscillations in the unobserved half.
SLOPE_PENALTY = 1.0
BEND_PENALTY = 1.0
WEEKLY_PENALTY = 0.1
YEARLY_PENALTY = 2.0
HOLIDAY_PENALTY = 0.1

# The calendar is sent to every task. It has at most one row per date, so this limit covers a full century.
MAX_HOLIDAYS = 36_525

# Cap the series per output batch: an input batch can hold thousands, each producing hundreds of days of output.
SERIES_PER_BATCH = 100


def _build_regressors(
    days: np.ndarray, train_days: np.ndarray, holidays: Mapping[int, int]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build each component's design matrix and ridge penalties for the given days."""
    span = train_days[-1] - train_days[0]
    years = (days - train_days[0])[:, None] / DAYS_PER_YEAR
    trend = np.hstack(
        [
            np.ones_like(years),
            years,
            np.maximum(years - CHANGEPOINTS * span / DAYS_PER_YEAR, 0),
        ]
    )
    weekly = (days[:, None] % 7 == np.arange(7)) - 1 / 7
    orders = np.arange(1, YEARLY_ORDER + 1)
    phase = 2 * np.pi * years * orders
    holiday_ids = np.array([holidays.get(day, -1) for day in days.tolist()])
    distinct_holiday_ids = np.unique(holiday_ids[holiday_ids >= 0])
    return [
        (trend, np.array([0.0, SLOPE_PENALTY, *[BEND_PENALTY] * len(CHANGEPOINTS)])),
        (weekly, np.full(7, WEEKLY_PENALTY)),
        (
            np.hstack([np.sin(phase), np.cos(phase)]),
            np.tile(YEARLY_PENALTY * orders**2, 2),
        ),
        (
            holiday_ids[:, None] == distinct_holiday_ids,
            np.full(len(distinct_holiday_ids), HOLIDAY_PENALTY),
        ),
    ]


def _fit_and_predict(
    train_days: np.ndarray,
    units: np.ndarray,
    target_days: np.ndarray,
    holidays: Mapping[int, int],
) -> np.ndarray:
    """Fit one date-sorted series and predict the target days, returning one row per name in ``OUTPUT_COLUMNS``."""
    n_days = len(train_days)
    blocks, penalties = zip(
        *_build_regressors(
            np.concatenate([train_days, target_days]), train_days, holidays
        )
    )
    x_train, x_target = np.split(np.hstack(blocks), [n_days])
    covariance = np.linalg.inv(x_train.T @ x_train + np.diag(np.concatenate(penalties)))
    weights = covariance @ (x_train.T @ units)

    block_offsets = np.cumsum([block.shape[1] for block in blocks[:-1]])
    components = [
        terms.sum(axis=1)
        for terms in np.split(x_target * weights, block_offsets, axis=1)
    ]
    yhat = sum(components)

    # Use a residual quantile because, unlike the variance, it is robust to bulk orders. The leverage terms correct
    # for in-sample residuals and for coefficient uncertainty on days unlike the training data.
    train_leverage, target_leverage = (
        ((x @ covariance) * x).sum(axis=1) for x in (x_train, x_target)
    )
    residual_quantile = np.quantile(
        np.abs(units - x_train @ weights) / np.sqrt(1 - train_leverage), COVERAGE
    )
    margin = max(residual_quantile, 1e-3 * units.std()) * np.sqrt(1 + target_leverage)
    outputs = np.stack([*components, yhat, yhat - margin, yhat + margin])
    if not np.isfinite(outputs).all():
        raise FloatingPointError("the forecast is not finite")
    return outputs


def _encode_holidays(holidays: DataFrame | None) -> dict[int, int]:
    """Map each holiday date, in days since the epoch, to an integer id for its name."""
    rows = (
        []
        if holidays is None
        else holidays.select(unix_date("ds"), "holiday").take(MAX_HOLIDAYS + 1)
    )
    if len(rows) > MAX_HOLIDAYS:
        raise ValueError(f"the holiday calendar has more than {MAX_HOLIDAYS} rows")
    name_to_id = {
        name: holiday_id
        for holiday_id, name in enumerate(sorted({name for _, name in rows}))
    }
    return {day: name_to_id[name] for day, name in rows}


def fit_batch(
    store_ids: pa.Array,
    sku_ids: pa.Array,
    histories: pa.Array,
    target_days: pa.Array,
    calendar: Mapping[int, int],
) -> pa.Array:
    """Fit each series and return ``OUTPUT_COLUMNS`` per target day. A failed fit logs a warning and yields null."""
    results = []
    for store_id, sku_id, history, targets in zip(
        store_ids, sku_ids, histories, target_days
    ):
        train_days, prediction_days = (
            dates.cast(pa.int32()).to_numpy()
            for dates in (history.values.field("ds"), targets.values)
        )
        try:
            results.append(
                _fit_and_predict(
                    train_days,
                    history.values.field("units").to_numpy(),
                    prediction_days,
                    calendar,
                )
            )
        except (FloatingPointError, np.linalg.LinAlgError) as error:
            log.warning(
                "skipping store %s, product %s: the baseline fit failed: %s",
                store_id,
                sku_id,
                error,
            )
            results.append(np.empty((len(OUTPUT_COLUMNS), 0)))
    sizes = np.array([result.shape[1] for result in results])
    values = pa.StructArray.from_arrays(list(np.hstack(results)), OUTPUT_COLUMNS)
    return pa.ListArray.from_arrays(
        np.append(0, sizes.cumsum()), values, mask=pa.array(sizes == 0)
    )


def fit_batches(
    batches: Iterator[tuple[pa.Array, ...]], calendar: Mapping[int, int]
) -> Iterator[pa.Array]:
    """Apply ``fit_batch`` to slices of at most ``SERIES_PER_BATCH`` series, preserving input order."""
    for columns in batches:
        for start in range(0, len(columns[0]), SERIES_PER_BATCH):
            yield fit_batch(
                *(column.slice(start, SERIES_PER_BATCH) for column in columns), calendar
            )


def _prediction_column(
    history: Column, target_days: Column, holidays: DataFrame | None
) -> Column:
    calendar = _encode_holidays(holidays)

    @arrow_udf(
        f"array<struct<{', '.join(f'{name}: double' for name in OUTPUT_COLUMNS)}>>"
    )
    def fit_series(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return fit_batches(batches, calendar)

    # Mark the UDF nondeterministic so the optimizer does not copy it into the downstream filter and refit each series.
    return fit_series.asNondeterministic()(*SERIES_KEYS, history, target_days)


def _eligible_series(
    df: DataFrame, min_history: int, cutoff: date | None = None
) -> DataFrame:
    """Return one row per series with enough rows up to the cutoff, with all its ``days`` and training ``history``."""

    def is_train_day(day: Column) -> Column:
        return lit(True) if cutoff is None else day <= cutoff

    units = nanvl(col("units").cast("double"), lit(None))
    series = (
        drop_null_ids(df)
        .groupBy(*SERIES_KEYS)
        .agg(
            count_if(is_train_day(col("ds"))).alias("n_rows"),
            sort_array(collect_list(struct("ds", units.alias("units")))).alias("days"),
        )
        .withColumn(
            "history",
            F.filter("days", lambda day: is_train_day(day.ds) & day.units.isNotNull()),
        )
    )
    return series.filter((col("n_rows") >= min_history) & (size("history") >= 2))


def forecast(
    df: DataFrame,
    horizon: int = HORIZON,
    min_history: int = MIN_HISTORY,
    holidays: DataFrame | None = None,
) -> DataFrame:
    """Forecast daily ``OUTPUT_COLUMNS`` for the ``horizon`` calendar days after each series' last date."""
    if horizon < 1:
        raise ValueError(f"the horizon must be at least 1, not {horizon}")
    last_day = array_max("days.ds")
    series = _eligible_series(df, min_history).withColumn(
        "ds", sequence(last_day + 1, last_day + horizon)
    )
    return _fit_and_explode(series, "ds", col("ds"), holidays).select(
        *SERIES_DAY_KEYS, "outputs.*"
    )


def predict_observed_days(
    df: DataFrame,
    cutoff: date | None = None,
    min_history: int = MIN_HISTORY,
    holidays: DataFrame | None = None,
) -> DataFrame:
    """Return ``OUTPUT_COLUMNS`` and actual units for held-out rows after ``cutoff``, or for all rows if it is None."""
    series = _eligible_series(df, min_history, cutoff)
    if cutoff is not None:
        series = series.withColumn(
            "days", F.filter("days", lambda day: day.ds > cutoff)
        ).filter(size("days") > 0)
    return _fit_and_explode(series, "days", col("days.ds"), holidays).select(
        *SERIES_KEYS, "days.*", "outputs.*"
    )


def _fit_and_explode(
    series: DataFrame, array_col: str, target_days: Column, holidays: DataFrame | None
) -> DataFrame:
    """Fit each series and explode ``array_col`` into one row per day, with that day's ``outputs``."""
    predictions = series.withColumn(
        "outputs", _prediction_column(col("history"), target_days, holidays)
    )
    return predictions.filter(col("outputs").isNotNull()).select(
        *SERIES_KEYS, inline(arrays_zip(array_col, "outputs"))
    )

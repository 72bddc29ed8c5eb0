"""Lag, moving-average and calendar features. Lags and averages count observed rows, not calendar days."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    dayofweek,
    get,
    lead,
    month,
    sort_array,
    struct,
    weekofyear,
)

from shelfcast.functions import calendar, windows
from shelfcast.functions.numeric import array_mean
from shelfcast.operators.panel import drop_null_ids
from shelfcast.schema import SERIES_KEYS

LAGS = (1, 7, 14, 28)

# Rows needed to compute one row's features: the longest lag plus the current row.
HISTORY_ROWS = max(LAGS) + 1


@dataclass(frozen=True)
class FeatureConvention:
    """Warehouse or offline feature definitions. A model must use the same convention for training and scoring."""

    mean_rows: dict[str, int]
    week_of_year: Callable[[Column | str], Column]
    keeps_null_ids: bool


# Warehouse moving-average windows are one row shorter than their names suggest, and its weeks start on Sunday.
WAREHOUSE = FeatureConvention(
    {"units_ma_7": 6, "units_ma_28": 27}, calendar.sunday_week, keeps_null_ids=True
)
OFFLINE = FeatureConvention(
    {"units_ma_7": 7, "units_ma_28": 28}, weekofyear, keeps_null_ids=False
)


def lag_features() -> dict[str, Column]:
    """Return expressions for units lagged by 1, 7, 14 and 28 rows."""
    return {
        f"units_lag_{lag}": F.lag("units", lag).over(windows.ordered_series_window())
        for lag in LAGS
    }


def moving_averages(
    convention: FeatureConvention = WAREHOUSE, units: Column | str = "units"
) -> dict[str, Column]:
    """Return trailing moving averages that exclude the current row and ignore nulls."""
    return {
        name: avg(units).over(windows.rows(-size, -1))
        for name, size in convention.mean_rows.items()
    }


def calendar_features(convention: FeatureConvention = WAREHOUSE) -> dict[str, Column]:
    """Return the day of week (Sunday is 1), week of year, month and weekend flag for ``ds``."""
    return {
        "dow": dayofweek("ds"),
        "week_of_year": convention.week_of_year("ds"),
        "month_of_year": month("ds"),
        "is_weekend": calendar.is_weekend("ds"),
    }


def with_features(
    panel_df: DataFrame, convention: FeatureConvention = WAREHOUSE
) -> DataFrame:
    """Add all feature columns to the panel in one pass over each series."""
    return panel_df.withColumns(
        lag_features() | moving_averages(convention) | calendar_features(convention)
    )


def is_warmed_up() -> Column:
    """Return whether the longest lag is non-null. This is false for the first 28 rows of a series."""
    return col(f"units_lag_{max(LAGS)}").isNotNull()


def feature_table(
    panel_df: DataFrame, convention: FeatureConvention = WAREHOUSE
) -> DataFrame:
    """Build the feature table from the panel, excluding warm-up rows."""
    return with_features(
        panel_df if convention.keeps_null_ids else drop_null_ids(panel_df), convention
    ).filter(is_warmed_up())


def is_newest(n_rows: int = 1) -> Column:
    """Return whether a row is in the last ``n_rows`` of its series. Uses ``lead`` to reuse the features' sort order."""
    return lead("ds", n_rows).over(windows.ordered_series_window()).isNull()


def get_latest_rows(df: DataFrame, n_rows: int = 1) -> DataFrame:
    """Return the latest ``n_rows`` rows of each series."""
    return (
        df.withColumn("is_newest", is_newest(n_rows))
        .filter("is_newest")
        .drop("is_newest")
    )


def get_recent_history(df: DataFrame, *value_cols: str) -> DataFrame:
    """Collect the rows needed for each series' latest features into an array sorted by descending date."""
    history = sort_array(collect_list(struct("ds", *value_cols)), asc=False)
    return (
        get_latest_rows(df, HISTORY_ROWS)
        .groupBy(*SERIES_KEYS)
        .agg(history.alias("history"))
    )


def features_from_history(
    units: Column, convention: FeatureConvention = WAREHOUSE
) -> dict[str, Column]:
    """Compute the features for ``ds`` from an array of units in descending date order, starting at ``ds``."""
    lags = {f"units_lag_{lag}": get(units, lag) for lag in LAGS}
    averages = {
        name: array_mean(F.slice(units, 2, size))
        for name, size in convention.mean_rows.items()
    }
    return lags | averages | calendar_features(convention)

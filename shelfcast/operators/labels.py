"""Training labels, computed as sums of units over row-based windows of the feature table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, row_number, when

from shelfcast.functions import windows
from shelfcast.operators.panel import drop_null_ids
from shelfcast.schema import HORIZON, LABEL

Label = Callable[[int], Column]


def full_window_sum(column: Column | str, window: WindowSpec, size: int) -> Column:
    """Sum over a window, returning null unless it contains exactly ``size`` non-null values."""
    return when(count(column).over(window) == size, F.sum(column).over(window))


def partial_forward_label(horizon: int = HORIZON) -> Column:
    """Sum units over the next ``horizon`` rows, allowing partial windows at the end of a series."""
    return F.sum("units").over(windows.rows(1, horizon))


def forward_label(horizon: int = HORIZON) -> Column:
    """Sum units over the next ``horizon`` rows, or return null if any are missing. Use this label for forecasting."""
    return full_window_sum("units", windows.rows(1, horizon), horizon)


def placeholder_label(horizon: int = HORIZON) -> Column:
    """Sum units over the ``horizon`` rows ending at the next row. Null before row number ``horizon`` of a series.

    This label is mostly past sales that the features already contain, so target leakage understates model error.
    """
    has_enough_history = row_number().over(windows.ordered_series_window()) >= horizon
    return when(
        has_enough_history,
        full_window_sum("units", windows.rows(2 - horizon, 1), horizon),
    )


LABELS: dict[str, Label] = {"placeholder": placeholder_label, "forward": forward_label}


def label_end(horizon: int = HORIZON) -> Column:
    """Return the last date in a row's forward label window."""
    return lead("ds", horizon).over(windows.ordered_series_window())


def labelled(
    features_df: DataFrame, label_fn: Label, horizon: int = HORIZON
) -> DataFrame:
    """Add the label column, dropping rows with null series IDs or a null label."""
    if horizon < 1:
        raise ValueError(f"the horizon must be at least 1, not {horizon}")
    return (
        drop_null_ids(features_df)
        .withColumn(LABEL, label_fn(horizon))
        .filter(col(LABEL).isNotNull())
    )


def with_all_labels(features_df: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Add a nullable column named after each label type, dropping rows with null series IDs."""
    return drop_null_ids(features_df).withColumns(
        {name: label_fn(horizon) for name, label_fn in LABELS.items()}
    )

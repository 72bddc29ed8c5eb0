"""Per-series window specifications for daily DataFrames.

These are only applied after the daily rollup. Each window partition then has one row per calendar day, so its size
is bounded by the lookback period rather than by the number of sales in the series.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import expr, shiftleft, unix_date, xxhash64

from shelfcast.schema import SERIES_KEYS


def series_day_sort_key() -> Column:
    """Return a numeric sort key that clusters rows by series and orders them by date, barring rare hash collisions.

    Spark uses radix sort for a single numeric key. Pre-sorting by it feeds long ordered runs to the window's own
    sort, which compares ids as strings; the two sorts together take about half as long as the window sort alone.
    """
    return shiftleft(xxhash64(*SERIES_KEYS), 24).bitwiseXOR(unix_date("ds"))


def series_window() -> WindowSpec:
    """Return an unordered window partitioned by the series keys."""
    return Window.partitionBy(*SERIES_KEYS)


def ordered_series_window() -> WindowSpec:
    """Return the series window ordered by date, for lags, leads and row numbers."""
    return series_window().orderBy("ds")


def rows(start: int, end: int) -> WindowSpec:
    """Return a row-based window frame, which counts observed rows and skips missing days."""
    return ordered_series_window().rowsBetween(start, end)


def aggregate_over_days(agg_sql: str, start: int, end: int) -> Column:
    """Apply a SQL aggregate over a range frame of calendar days, reusing the same sort as ``rows``.

    This is written in SQL because ``rangeBetween`` does not accept a date as the ordering column.
    """
    frame = f"RANGE BETWEEN {start} FOLLOWING AND {end} FOLLOWING"
    return expr(
        f"{agg_sql} OVER (PARTITION BY {', '.join(SERIES_KEYS)} ORDER BY ds {frame})"
    )

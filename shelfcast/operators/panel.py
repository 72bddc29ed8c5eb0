"""Aggregate raw sales into the daily panel: one row per store, product and day.

After aggregation a series has at most one row per day, which bounds the size of every downstream window. When a series
has about one sale a day, map-side aggregation saves nothing and makes each task hold its entire input. Large inputs are
therefore repartitioned once up front, based on row count, unless a skewed series would exceed the per-task row limit.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    lead,
    posexplode,
    sequence,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from shelfcast.functions import windows
from shelfcast.schema import LOOKBACK_DAYS, SERIES_KEYS, SERIES_DAY_KEYS, Schema

# Totals per series and day. Unlike a mean price, these are additive across loads.
TOTALS_SCHEMA: Schema = {
    "units": "double",
    "price_sum": "double",
    "price_count": "bigint",
    "promo_touches": "bigint",
    "n_rows": "bigint",
}

# A task can aggregate and sort this many rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 1_000_000


def estimate_num_partitions(df: DataFrame, n_rows: int) -> int:
    """Return the partition count for ``n_rows``: 1 if they fit in one task, else a multiple of default parallelism."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        n_cores * math.ceil(n_rows / (n_cores * ROWS_PER_TASK))
        if n_rows > ROWS_PER_TASK
        else 1
    )


def repartition_by_series(df: DataFrame, n_rows: int = 0) -> DataFrame:
    """Repartition by series key, deriving the partition count from ``n_rows`` for large inputs."""
    n_partitions = estimate_num_partitions(df, n_rows)
    return (
        df.repartition(n_partitions, *SERIES_KEYS)
        if n_partitions > 1
        else df.repartition(*SERIES_KEYS)
    )


def filter_sales_to_lookback(
    sales: DataFrame, as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Filter sales to ``as_of`` and the preceding ``lookback_days``, using the raw column for predicate pushdown."""
    sale_date = col("sale_date")
    return sales.filter(
        (sale_date >= as_of - timedelta(lookback_days))
        & (sale_date < as_of + timedelta(1))
    )


def filter_days_to_lookback(
    df: DataFrame, as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Filter a daily DataFrame to the same date range as ``filter_sales_to_lookback``."""
    return df.filter(col("ds").between(as_of - timedelta(lookback_days), as_of))


def has_ids() -> Column:
    """Return a predicate that is true when both ``store_id`` and ``sku_id`` are non-null."""
    return col("store_id").isNotNull() & col("sku_id").isNotNull()


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``store_id`` or ``sku_id``."""
    return df.filter(has_ids())


def aggregate_daily_totals(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute additive totals and any extra aggregates per series and day. Null ids are kept as grouping keys."""
    return sales.groupBy(*SERIES_KEYS, to_date("sale_date").alias("ds")).agg(
        F.sum("units_sold").alias("units"),
        F.sum("unit_price").alias("price_sum"),
        count("unit_price").alias("price_count"),
        F.sum("promo_flag").alias("promo_touches"),
        count("*").alias("n_rows"),
        *extra_aggs,
    )


def _roll_up(sales: DataFrame, keep_series_together: bool) -> DataFrame:
    series_counts = sales.groupBy(*SERIES_KEYS).count()
    n_rows, max_series_rows = series_counts.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    if max_series_rows <= ROWS_PER_TASK < n_rows:
        return aggregate_daily_totals(
            repartition_by_series(
                sales.withColumn("sale_date", to_date("sale_date")), n_rows
            )
        )
    return (
        repartition_by_series(aggregate_daily_totals(sales), n_rows)
        if keep_series_together
        else aggregate_daily_totals(sales)
    )


def aggregate_daily_totals_autosized(sales: DataFrame) -> DataFrame:
    """Run ``aggregate_daily_totals`` with auto-sized partitions. This scans the ids, so stage expensive inputs first."""
    return _roll_up(sales, keep_series_together=False)


def merge_totals(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum partial totals for the same series and day."""
    return totals.groupBy(*SERIES_DAY_KEYS).agg(
        *(F.sum(name).alias(name) for name in TOTALS_SCHEMA), *extra_aggs
    )


def panel_from_totals(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the six panel columns and any extras. Price is averaged over sales rows, not weighted by units."""
    avg_price = try_divide("price_sum", "price_count").alias("avg_price")
    return totals.select(
        *SERIES_DAY_KEYS, "units", avg_price, "promo_touches", *extra_cols
    )


def build_daily_panel(
    sales: DataFrame, as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute units, mean price and promotion count per series and day in the lookback. Date gaps are not filled."""
    return panel_from_totals(
        aggregate_daily_totals_autosized(
            filter_sales_to_lookback(sales, as_of, lookback_days)
        )
    )


def partition_for_series_windows(df: DataFrame, n_rows: int = 0) -> DataFrame:
    """Repartition and sort a daily DataFrame for per-series window functions. This only affects performance."""
    return repartition_by_series(df, n_rows).sortWithinPartitions(
        windows.series_day_sort_key()
    )


def partition_stored_for_series_windows(stored_df: DataFrame) -> DataFrame:
    """Apply ``partition_for_series_windows`` to a file-backed DataFrame, which is cheap to count."""
    return partition_for_series_windows(stored_df, stored_df.count())


def build_partitioned_panel(sales: DataFrame, as_of: date) -> DataFrame:
    """Build the daily panel, partitioned and sorted for per-series window functions."""
    totals = _roll_up(filter_sales_to_lookback(sales, as_of), keep_series_together=True)
    return panel_from_totals(totals).sortWithinPartitions(windows.series_day_sort_key())


def filter_observed_units(panel: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and units."""
    return drop_null_ids(panel).filter(col("units").isNotNull())


def fill_date_gaps(observed: DataFrame) -> DataFrame:
    """Return a row for every date from a series' first to its last observation, with null units on missing dates.

    Each observation is exploded over the gap that follows it, which avoids joining a calendar table.
    """
    gap_end = coalesce(
        date_sub(lead("ds").over(windows.ordered_series_window()), 1), "ds"
    )
    date_ranges = observed.withColumn("gap_end", gap_end)
    date_spine = date_ranges.select(
        *SERIES_KEYS,
        "units",
        posexplode(sequence("ds", "gap_end")).alias("offset", "ds"),
    )
    is_observed = col("offset") == 0
    return date_spine.select(
        *SERIES_DAY_KEYS,
        when(is_observed, col("units")).alias("units"),
        is_observed.alias("observed"),
    )

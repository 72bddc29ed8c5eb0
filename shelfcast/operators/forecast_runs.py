"""Stored baseline forecast runs. Runs are identified by ``issued_at`` and may overlap or contain duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    date_sub,
    datediff,
    explode,
    max_by,
    sort_array,
    when,
)

from shelfcast.operators.panel import repartition_by_series
from shelfcast.schema import (
    FORECAST_RUNS_SCHEMA,
    HORIZON,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    Schema,
)

FORECAST_VALUE_COLUMNS = ["yhat", "yhat_lower", "yhat_upper"]

# Schema for the latest forecast per series and day. ``runs`` holds the issue time of every run covering that key,
# so it grows with the number of runs, not the number of rows.
MERGED_RUNS: Schema = {**FORECAST_RUNS_SCHEMA, "runs": "array<timestamp_ntz>"}


def get_latest_daily_forecasts(forecasts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest run's forecast for each series and day, even if its bounds are null."""
    latest_cols = (
        max_by(name, "issued_at").alias(name)
        for name in FORECAST_VALUE_COLUMNS
        if name in forecasts.columns
    )
    return forecasts.groupBy(*SERIES_DAY_KEYS).agg(
        *latest_cols, F.max("issued_at").alias("issued_at"), *extra_aggs
    )


def merge_runs(stored: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Upsert runs into a table of latest forecasts. The merge is idempotent and order-independent.

    Stored rows are exploded to one row per run. Copying their values is safe because only the latest can be selected.
    """
    exploded_df = stored.withColumn("issued_at", explode("runs")).drop("runs")
    return get_latest_daily_forecasts(
        exploded_df.unionByName(forecasts),
        sort_array(collect_set("issued_at")).alias("runs"),
    )


def run_totals(forecasts: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return the origin date and total per series and run. The total is null unless it covers exactly the horizon."""
    is_complete = (count("*") == horizon) & (
        datediff(F.max("ds"), F.min("ds")) == horizon - 1
    )
    deduplicated_df = repartition_by_series(
        forecasts.select(*SERIES_DAY_KEYS, "issued_at", "yhat"), forecasts.count()
    ).distinct()
    return deduplicated_df.groupBy(*SERIES_KEYS, "issued_at").agg(
        date_sub(F.min("ds"), 1).alias("ds"),
        when(is_complete, F.sum("yhat")).alias("baseline_yhat"),
    )


def get_latest_run_totals(forecasts: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return ``run_totals`` for the latest run of each series."""
    latest_cols = (
        max_by(name, "issued_at").alias(name) for name in ("ds", "baseline_yhat")
    )
    return run_totals(forecasts, horizon).groupBy(*SERIES_KEYS).agg(*latest_cols)

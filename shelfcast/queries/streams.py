"""Streaming queries that process all available input, then stop. Rerunning with the same ``output_dir`` resumes them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.request_body import BATCH, SINGLE
from shelfcast.operators.forecast_runs import get_latest_daily_forecasts
from shelfcast.operators.panel import filter_days_to_lookback, filter_sales_to_lookback
from shelfcast.queries.snapshot import AS_OF, Snapshot
from shelfcast.schema import SERIES_DAY_KEYS
from shelfcast.sources.staging import stage
from shelfcast.streaming.requests import (
    BatchScoringJob,
    SingleScoringJob,
    HourlyTrafficJob,
)
from shelfcast.streaming.sales import ForecastErrorJob, LiveForecastJob, LivePanelJob


def daily_rollup_stream(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the daily panel from the sales stream, including late and out-of-order sales."""
    snapshot = Snapshot(spark, data_dir, as_of, output_dir)
    return filter_days_to_lookback(
        LivePanelJob(snapshot.output("live_panel")).catch_up(snapshot.sales_stream()),
        as_of,
    )


def live_demand_forecast_stream(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Update each series' latest features and seven-day forecast from the sales stream, for a fixed ``as_of``."""
    snapshot = Snapshot(spark, data_dir, as_of, output_dir)
    job = LiveForecastJob(snapshot.output("live_forecast"), snapshot.latest_model())
    job.insist_on(spark, "as_of", as_of)
    return job.catch_up(filter_sales_to_lookback(snapshot.sales_stream(), as_of))


def forecast_error_stream(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each store's daily error against the stored forecasts and flag days above the WMAPE threshold."""
    snapshot = Snapshot(spark, data_dir, as_of, output_dir)
    forecast_df = stage(
        get_latest_daily_forecasts(snapshot.forecasts()).select(
            *SERIES_DAY_KEYS, "yhat"
        ),
        "newest-forecasts",
    )
    errors_df = ForecastErrorJob(
        snapshot.output("forecast_errors"), forecast_df
    ).catch_up(snapshot.sales_stream())
    return filter_days_to_lookback(errors_df, as_of)


def score_request_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one response per valid single request, ignoring duplicates and including late arrivals."""
    snapshot = Snapshot(spark, data_dir, output_dir=output_dir)
    return SingleScoringJob(
        snapshot.output("single_scoring"), snapshot.latest_model()
    ).catch_up(snapshot.request_stream(SINGLE))


def score_batch_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one prediction per item of each valid batch request, ignoring duplicates and including late arrivals."""
    snapshot = Snapshot(spark, data_dir, output_dir=output_dir)
    return BatchScoringJob(
        snapshot.output("batch_scoring"), snapshot.latest_model()
    ).catch_up(snapshot.request_stream(BATCH))


def request_traffic_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally count accepted and rejected requests per hour and route from both request logs."""
    snapshot = Snapshot(spark, data_dir, output_dir=output_dir)
    return HourlyTrafficJob(snapshot.output("traffic")).catch_up(
        snapshot.request_stream(SINGLE, BATCH)
    )

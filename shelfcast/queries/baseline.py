"""Queries for the per-series seasonal baseline and its forecast table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.functions.calendar import timestamp_ntz_literal
from shelfcast.models import seasonal
from shelfcast.operators.panel import filter_observed_units
from shelfcast.operators.splits import split_by_date
from shelfcast.plans import model_jobs
from shelfcast.plans.incremental import StoredForecasts
from shelfcast.queries.snapshot import AS_OF, Snapshot
from shelfcast.schema import HORIZON, MIN_HISTORY, SERIES_DAY_KEYS
from shelfcast.sources.staging import stage


def series_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Write daily forecasts for the next week for every series with at least six months of history."""
    snapshot = Snapshot(spark, data_dir, as_of, output_dir)
    return model_jobs.forecast_baseline(
        spark, snapshot.store_features(), snapshot.output("forecast"), horizon
    )


def series_forecast_holidays_intervals(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    horizon: int = HORIZON,
    min_history: int = MIN_HISTORY,
) -> DataFrame:
    """Write the daily forecast with holiday effects and 80% prediction intervals."""
    snapshot = Snapshot(spark, data_dir, as_of, output_dir)
    features = snapshot.store_features()
    forecast_dir = snapshot.output("interval_forecast")
    return model_jobs.forecast_baseline(
        spark,
        features,
        forecast_dir,
        horizon,
        min_history,
        snapshot.holidays(),
        intervals=True,
    )


def baseline_holdout_backtest(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest the baseline with the last four weeks held out, returning forecasts alongside actuals."""
    snapshot = Snapshot(spark, data_dir, as_of)
    split = split_by_date(
        stage(
            filter_observed_units(snapshot.features()).select(
                *SERIES_DAY_KEYS, "units"
            ),
            "daily-units",
        )
    )
    backtest = seasonal.predict_observed_days(
        split.rows, split.cutoff, holidays=snapshot.holidays()
    )
    return backtest.select(
        *SERIES_DAY_KEYS, "units", "yhat", *seasonal.INTERVAL_COLUMNS
    )


def baseline_components(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Decompose each series' history into the baseline's trend, weekly, yearly and holiday components."""
    snapshot = Snapshot(spark, data_dir, as_of)
    history = seasonal.predict_observed_days(
        snapshot.features(), holidays=snapshot.holidays()
    )
    return history.select(*SERIES_DAY_KEYS, "units", *seasonal.COMPONENTS, "yhat")


def forecast_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_until: datetime = datetime(2025, 6, 9, 23),
) -> DataFrame:
    """Store runs issued before ``stored_until``, upsert the rest, and return the latest forecast per series and day."""
    snapshot = Snapshot(spark, data_dir, output_dir=output_dir)
    forecast_table = StoredForecasts(spark, snapshot.output("forecasts"))
    is_before_cutoff = col("issued_at") < timestamp_ntz_literal(stored_until)
    forecast_table.merge(snapshot.forecasts().filter(is_before_cutoff))
    forecast_table.merge(snapshot.forecasts().filter(~is_before_cutoff))
    return forecast_table.read()

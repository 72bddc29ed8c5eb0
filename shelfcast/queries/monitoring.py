"""Monitoring queries for forecast and serving accuracy, feature drift and training-serving skew."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.request_body import BATCH, SINGLE
from shelfcast.operators import intervals, monitoring, requests
from shelfcast.operators.labels import placeholder_label
from shelfcast.operators.panel import filter_sales_to_lookback
from shelfcast.queries.snapshot import AS_OF, Snapshot
from shelfcast.sources.sinks import overwrite_parquet, write_json


def forecast_sanity_check(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Flag series whose tree forecast diverges from their latest baseline run, for review before ordering stock."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return monitoring.flag_divergent_forecasts(
        snapshot.features(), snapshot.latest_model(), snapshot.forecasts()
    )


def model_vs_baseline_weekly(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare the latest model with the stored baseline on the same seven-day totals, for slow and fast movers."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return monitoring.compare_weekly_errors(
        snapshot.series(), snapshot.latest_model(), snapshot.forecasts()
    )


def baseline_error_by_lead(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute error metrics for the stored daily forecasts by lead time in days."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return monitoring.compute_error_by_lead_time(
        filter_sales_to_lookback(snapshot.sales(), as_of), snapshot.forecasts()
    )


def baseline_interval_coverage(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute per-store coverage of the stored 80% prediction intervals against actual sales."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return monitoring.interval_coverage(
        filter_sales_to_lookback(snapshot.sales(), as_of), snapshot.forecasts()
    )


def interval_coverage_backtest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest 80% intervals calibrated on earlier data against holdout demand, and write weekly coverage as JSON."""
    snapshot = Snapshot(spark, data_dir, as_of, output_dir)
    backtest_df = overwrite_parquet(
        intervals.backtest(snapshot.features(), snapshot.latest_model()),
        snapshot.output("interval_backtest"),
    )
    write_json(
        spark,
        intervals.compute_coverage_rates(backtest_df),
        snapshot.output("interval_coverage.json"),
    )
    return backtest_df


def served_prediction_accuracy(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute per-store accuracy of predictions for logged requests against the following week's sales."""
    snapshot = Snapshot(spark, data_dir, as_of)
    responses_df = requests.score_singles(
        requests.filter_valid_requests(requests.decode(snapshot.requests(SINGLE))),
        snapshot.latest_model(),
    )
    return monitoring.compute_serving_accuracy(responses_df, snapshot.panel(), as_of)


def request_feature_drift(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure weekly drift of request features relative to the training set."""
    snapshot = Snapshot(spark, data_dir, as_of)
    items_df = requests.items(requests.decode(snapshot.requests(SINGLE, BATCH)))
    return monitoring.compute_feature_drift(
        items_df, snapshot.frames(placeholder_label).train
    )


def request_feature_skew(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure training-serving skew between single requests and the feature table, joined on series and day."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return monitoring.compute_feature_skew(
        requests.items(requests.decode(snapshot.requests(SINGLE))), snapshot.features()
    )

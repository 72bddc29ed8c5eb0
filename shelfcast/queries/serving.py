"""Queries for replenishment forecasting and for scoring logged prediction requests."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.functions.request_body import BATCH, SINGLE
from shelfcast.models import explain
from shelfcast.models.registry import get_pinned_model
from shelfcast.operators import intervals, outlook, requests
from shelfcast.operators.features import feature_table, is_newest
from shelfcast.operators.labels import forward_label
from shelfcast.operators.panel import drop_null_ids, partition_stored_for_series_windows
from shelfcast.operators.reconciliation import reconcile
from shelfcast.operators.splits import extract_holdout, split_by_date
from shelfcast.plans.weekly_forecast import WeeklyForecast
from shelfcast.queries.snapshot import AS_OF, Snapshot
from shelfcast.schema import LABEL, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.sources.sinks import overwrite_parquet
from shelfcast.sources.staging import stage

# The weekly job starts at this time on the morning after its last sale day.
WEEKLY_RUN_STARTS = time(7)


def next_week_demand(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the replenishment forecast with the latest model's seven-day demand prediction per series."""
    snapshot = Snapshot(spark, data_dir, as_of, output_dir)
    return overwrite_parquet(
        outlook.next_week(snapshot.features(), snapshot.latest_model()),
        snapshot.output("next_week"),
    )


def next_week_intervals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the replenishment forecast with 80% intervals from holdout errors, for sizing safety stock."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return intervals.next_week(snapshot.features(), snapshot.latest_model())


def best_model_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast next week with the tree model or seasonal baseline, whichever has been more accurate per series."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return outlook.select_best_forecast(
        snapshot.series(), snapshot.latest_model(), snapshot.forecasts()
    )


def reconciled_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast store, product and chain totals directly, and reconcile the series forecasts to sum to them."""
    snapshot = Snapshot(spark, data_dir, as_of)
    panel_df = stage(drop_null_ids(snapshot.panel()), "panel")
    return reconcile(
        outlook.next_week(
            feature_table(partition_stored_for_series_windows(panel_df)),
            snapshot.latest_model(),
        ),
        panel_df,
        as_of,
    )


def forecast_feature_contributions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Decompose each series' replenishment forecast into the mean prediction and per-feature contributions."""
    snapshot = Snapshot(spark, data_dir, as_of)
    extra_columns = {LABEL: forward_label(), "is_newest": is_newest()}
    features_df = stage(
        drop_null_ids(snapshot.features()).withColumns(extra_columns), "features"
    )
    train_df = split_by_date(features_df.dropna(subset=LABEL)).train
    return explain.feature_contributions(
        snapshot.latest_model(),
        train_df,
        features_df.filter("is_newest"),
        *SERIES_DAY_KEYS
    )


def weekly_forecast_replay(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    n_weeks: int = 4,
) -> DataFrame:
    """Replay successive weekly runs on point-in-time sales, and return forecast revisions from late-arriving data."""
    snapshot = Snapshot(spark, data_dir, as_of, output_dir)
    job = WeeklyForecast(
        spark, snapshot.output("weekly_forecast"), snapshot.latest_model()
    )
    for weeks_ago in reversed(range(n_weeks)):
        run_as_of = as_of - timedelta(weeks=weeks_ago)
        job.run(
            snapshot.sales_path,
            run_as_of,
            datetime.combine(run_as_of + timedelta(1), WEEKLY_RUN_STARTS),
        )
    return job.revisions()


def cold_start_demand(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast seven-day demand for series too new for the model, which would otherwise get no stock."""
    return outlook.forecast_cold_start(Snapshot(spark, data_dir, as_of).series(), as_of)


def recursive_weekly_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast four weeks recursively with the seven-day model, feeding each week's forecast back as history."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return outlook.forecast_weeks_recursively(
        snapshot.series(), snapshot.latest_model()
    )


def score_with_rollback(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, version: int | None = None
) -> DataFrame:
    """Score the last four weeks with both the pinned model (``version`` or the default) and the latest model."""
    snapshot = Snapshot(spark, data_dir, as_of)
    pinned_model = get_pinned_model(snapshot.models(), version=version)
    latest_model = snapshot.latest_model()
    return outlook.score_with_models(
        extract_holdout(snapshot.features()), pinned=pinned_model, latest=latest_model
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logged single requests with the latest model, marking invalid ones as rejected."""
    snapshot = Snapshot(spark, data_dir)
    responses_df = requests.score_singles(
        requests.decode(snapshot.requests(SINGLE)), snapshot.latest_model()
    )
    return responses_df.select("request_id", "status", *SERIES_KEYS, "yhat")


def score_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logged batch requests, preserving item order. A request is rejected if any of its items is invalid."""
    snapshot = Snapshot(spark, data_dir)
    responses_df = requests.score_batches(
        requests.decode(snapshot.requests(BATCH)), snapshot.latest_model()
    )
    return responses_df.select("request_id", "status", "yhat")


def request_decode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the status of every single and batch request, and quarantine rejected requests with their bodies."""
    snapshot = Snapshot(spark, data_dir, output_dir=output_dir)
    decoded_df = requests.decode(snapshot.requests(SINGLE, BATCH))
    outcomes_df = overwrite_parquet(
        decoded_df.drop(*SERIES_KEYS, "items"), snapshot.output("outcomes")
    )
    overwrite_parquet(requests.refused(outcomes_df), snapshot.output("quarantine"))
    return outcomes_df.select("route", "request_id", "status", "n_items")


def request_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered vector of twelve model features for each item of every accepted request."""
    items_df = requests.items(
        requests.decode(Snapshot(spark, data_dir).requests(SINGLE, BATCH))
    )
    return items_df.select(
        "route",
        "request_id",
        "item_no",
        requests.fill_missing_features(col("features")).alias("features"),
    )

"""Queries for quality gating, promotion, comparison and diagnostics of saved models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, lit

from shelfcast.models.registry import (
    Registry,
    get_candidate_models,
    get_pinned_model,
    require_models,
    get_registered_versions,
)
from shelfcast.models.trees import save_model
from shelfcast.operators import diagnostics, evaluation
from shelfcast.operators.features import is_newest
from shelfcast.operators.forecast_runs import get_latest_daily_forecasts
from shelfcast.operators.labels import forward_label, placeholder_label
from shelfcast.operators.panel import drop_null_ids
from shelfcast.operators.splits import (
    extract_holdout,
    is_holdout_candidate,
    split_by_date,
)
from shelfcast.plans import model_jobs
from shelfcast.queries.snapshot import AS_OF, Snapshot
from shelfcast.schema import (
    HOLDOUT_DAYS,
    LABEL,
    MODEL_FEATURES,
    SERIES_DAY_KEYS,
    WMAPE_THRESHOLD,
    Schema,
)
from shelfcast.sources.staging import stage
from shelfcast.sources.tables import create_summary_frame

LIFECYCLE: Schema = {
    "step_no": "int",
    "action": "string",
    "model_id": "bigint",
    "wmape": "double",
    "new_version": "int",
    "latest_version": "int",
    "served_model_id": "bigint",
    "served_version": "int",
    "n_series": "bigint",
    "total_yhat": "double",
}


def _score_holdout(data: Snapshot) -> DataFrame:
    model = data.latest_model()
    return diagnostics.with_yhat(data.holdout(forward_label), model)


def _get_holdout_candidates_and_latest(labelled: DataFrame) -> DataFrame:
    """Select the holdout candidates for the quality gate and each series' latest row for forecasting."""
    is_candidate = is_holdout_candidate(col(LABEL).isNotNull() & ~isnan(LABEL))
    tail_rows = labelled.withColumn("in_tail", is_candidate).filter(
        "in_tail OR is_newest"
    )
    return tail_rows.select("ds", *MODEL_FEATURES, LABEL, "is_newest")


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    threshold: float = WMAPE_THRESHOLD,
) -> DataFrame:
    """Check the latest model's holdout WMAPE against the threshold, and record it alongside the baseline's."""
    snapshot = Snapshot(spark, data_dir, as_of, output_dir)
    model = snapshot.latest_model()
    forecasts = snapshot.forecasts()
    return model_jobs.run_gate(
        snapshot.holdout(placeholder_label),
        model,
        forecasts,
        snapshot.output("gate.json"),
        threshold,
    )


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Return MAE, RMSE, WMAPE, MAPE and bias for the latest model and stored baseline, and write them as JSON."""
    snapshot = Snapshot(spark, data_dir, as_of, output_dir)
    labelled = snapshot.labelled(placeholder_label)
    forecasts = snapshot.forecasts()
    return model_jobs.write_report(
        labelled,
        snapshot.latest_model(),
        forecasts,
        snapshot.output("report.json"),
        holdout_days,
    )


def model_promotion(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the quality gate on every candidate model and register those that pass as new versions."""
    snapshot = Snapshot(spark, data_dir, as_of, output_dir)
    registry = Registry(spark, snapshot.output("registry"))
    return model_jobs.promote_candidates(
        snapshot.holdout(placeholder_label), snapshot.models(), registry
    )


def model_registry_lifecycle(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Pin a rollback version, gate each candidate for registration, then unpin; report the serving state per step."""
    snapshot = Snapshot(spark, data_dir, as_of, output_dir)
    models = snapshot.models()
    registry = Registry(spark, snapshot.output("registry"))
    steps = []
    registry.adopt(get_registered_versions(models).withColumn("is_default", lit(False)))
    derived_columns = {LABEL: placeholder_label(), "is_newest": is_newest()}
    features = stage(
        _get_holdout_candidates_and_latest(
            drop_null_ids(snapshot.features()).withColumns(derived_columns)
        ),
        "features",
    )
    holdout = split_by_date(features.dropna(subset=LABEL)).holdout
    latest_features = stage(features.filter("is_newest"), "newest")

    def record_step(action: str, **outcome) -> None:
        served_model = registry.served()
        n_series, total_yhat = (
            latest_features.select(served_model.predict().alias("yhat"))
            .agg(count("*"), F.sum("yhat"))
            .first()
        )
        state = {
            "latest_version": get_registered_versions(registry.models())
            .agg(F.max("model_version"))
            .first()[0],
            "served_model_id": served_model.model_id,
            "served_version": served_model.model_version,
            "n_series": n_series,
            "total_yhat": total_yhat or 0.0,
        }
        steps.append({"step_no": len(steps) + 1, "action": action, **outcome, **state})

    rollback_model = get_pinned_model(models)
    registry.pin(rollback_model.model_version, model_id=rollback_model.model_id)
    record_step("pin", model_id=rollback_model.model_id)
    for candidate in get_candidate_models(models):
        model_dir = snapshot.output(f"candidates/{candidate.model_id}")
        save_model(spark, candidate, model_dir)
        record_step(
            "register",
            **model_jobs.register_model(holdout, model_dir, registry).first().asDict(),
        )
    registry.unpin()
    record_step("unpin")
    return create_summary_frame(spark, steps, LIFECYCLE)


def forecast_holdout_join(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Inner join holdout rows to the latest stored baseline forecast for each series and day."""
    snapshot = Snapshot(spark, data_dir, as_of)
    holdout = extract_holdout(
        snapshot.labelled(placeholder_label).select(*SERIES_DAY_KEYS, "units", LABEL)
    )
    return holdout.join(
        get_latest_daily_forecasts(snapshot.forecasts()), SERIES_DAY_KEYS
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank all saved models on the same holdout set to inform serving and rollback decisions."""
    snapshot = Snapshot(spark, data_dir, as_of)
    models = require_models(snapshot.models(), "saved model")
    return evaluation.leaderboard(snapshot.holdout(forward_label), models)


def weekly_gate_backtest(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest the quality gate for every registered version on each week of the full history."""
    snapshot = Snapshot(spark, data_dir, as_of)
    models = require_models(
        get_registered_versions(snapshot.models()), "registered version"
    )
    return evaluation.weekly_gate(snapshot.labelled(forward_label), models)


def naive_benchmark(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare the latest model with naive forecasts on both the placeholder and forward labels."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return evaluation.naive_benchmark(snapshot.features(), snapshot.latest_model())


def saved_model_loss_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the latest model's train and holdout RMSE after each tree, to help tune the number of trees."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return (
        snapshot.latest_model()
        .loss_curve(snapshot.frames(forward_label).marked)
        .drop("train_rows", "holdout_rows")
    )


def metrics_by_series(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the latest model's five holdout error metrics for each series."""
    return diagnostics.errors_by_series(
        _score_holdout(Snapshot(spark, data_dir, as_of))
    )


def metrics_by_level(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the latest model's holdout metrics at the series, store, product and chain aggregation levels."""
    return diagnostics.errors_by_level(_score_holdout(Snapshot(spark, data_dir, as_of)))


def worst_series_per_store(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the five products that contribute the most holdout error in each store."""
    return diagnostics.worst_series(_score_holdout(Snapshot(spark, data_dir, as_of)))


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate each store's median and tail error quantiles over the full history."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return diagnostics.error_quantiles(
        diagnostics.with_yhat(snapshot.labelled(forward_label), snapshot.latest_model())
    )


def absent_feature_impact(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure the accuracy loss when a feature is missing at scoring time and defaults to zero."""
    snapshot = Snapshot(spark, data_dir, as_of)
    model = snapshot.latest_model()
    return diagnostics.absent_feature_impact(snapshot.holdout(forward_label), model)


def stockout_forecast_bias(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure the latest model's bias when stock-outs occur shortly before or after the forecast date."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return diagnostics.stockout_bias(snapshot.series(), snapshot.latest_model())


def feature_convention_gap(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure the skew between warehouse and offline features, and its effect on predictions."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return diagnostics.feature_convention_skew(
        snapshot.series(), snapshot.latest_model()
    )


def label_leakage_audit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Correlate each feature with the placeholder and forward labels to detect label leakage."""
    return diagnostics.label_leakage(Snapshot(spark, data_dir, as_of).features())

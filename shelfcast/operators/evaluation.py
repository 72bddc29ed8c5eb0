"""Holdout evaluation: the quality gate, the metrics report and model comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shelfcast.functions import calendar, metrics, windows
from shelfcast.models.trees import TreeModel
from shelfcast.operators.forecast_runs import get_latest_daily_forecasts
from shelfcast.operators.frames import explode_cases, union_with_source
from shelfcast.operators.labels import LABELS, full_window_sum, with_all_labels
from shelfcast.operators.splits import split_by_date
from shelfcast.schema import (
    HOLDOUT_DAYS,
    HORIZON,
    LABEL,
    MODEL_FEATURES,
    MODELS_SCHEMA,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    WMAPE_THRESHOLD,
)
from shelfcast.sources.staging import stage

BOOSTED, BASELINE = "boosted", "baseline"
NAIVE_PREDICTORS = {
    "lag_7": "units_lag_7",
    "ma_7": "units_ma_7",
    "ma_28": "units_ma_28",
}

# Round errors before comparing them so that floating-point summation order cannot affect rankings.
RANKING_DECIMALS = 6


def naive_forecast(feature: str, horizon: int = HORIZON) -> Column:
    """Forecast the horizon total as a daily feature multiplied by ``horizon``, treating null as 0."""
    return horizon * zeroifnull(feature)


def with_both_forecasts(
    holdout_df: DataFrame, model: TreeModel, forecast_df: DataFrame
) -> DataFrame:
    """Score the holdout with the tree model and left join the baseline ``yhat`` on series and day.

    If ``forecast_df`` has multiple runs, the latest by ``issued_at`` is used. ``forecast_df`` may be empty.
    """
    if "issued_at" in forecast_df.columns:
        forecast_df = get_latest_daily_forecasts(forecast_df)
    baseline_df = forecast_df.select(*SERIES_DAY_KEYS, col("yhat").alias(BASELINE))
    return holdout_df.select(
        *SERIES_DAY_KEYS, LABEL, model.predict().alias(BOOSTED)
    ).join(baseline_df, SERIES_DAY_KEYS, "left")


def gate(predictions_df: DataFrame, threshold: float = WMAPE_THRESHOLD) -> DataFrame:
    """One row that decides whether the tree model may be registered. An empty holdout fails.

    The baseline's error is for information only. It is a share of the whole holdout's demand, however few rows
    the baseline covers.
    """
    y = col(LABEL)
    metrics_df = predictions_df.agg(
        count("*").alias("holdout_rows"),
        metrics.gate_wmape(y, col(BOOSTED)).alias("wmape_model"),
        metrics.floored_error_ratio(F.abs(col(BASELINE) - y), y).alias(
            "wmape_baseline"
        ),
    )
    return metrics_df.withColumn(
        "passed", metrics.is_within_threshold(col("wmape_model"), threshold)
    )


def report(predictions_df: DataFrame) -> DataFrame:
    """Compute all five error metrics for both models, each over the holdout rows it has predictions for."""
    metrics_by_model = {}
    for name in (BOOSTED, BASELINE):
        metric_cols = metrics.error_metrics(
            col(LABEL), col(name), where=col(name).isNotNull()
        )
        metrics_by_model[name] = [count(name).alias("n_rows"), *metric_cols]
    return predictions_df.select(explode_cases("model", metrics_by_model))


def sum_over_label_window(
    daily_forecast_df: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Sum the daily forecasts for each series' feature rows over the same window as the forward label."""
    return daily_forecast_df.select(
        *SERIES_DAY_KEYS,
        full_window_sum("yhat", windows.rows(1, horizon), horizon).alias("yhat"),
    )


def compare_with_baseline(
    predictions_df: DataFrame, threshold: float = WMAPE_THRESHOLD
) -> DataFrame:
    """Compute each model's WMAPE on its own rows and on rows both predict, plus the tree model's gate result."""
    y = col(LABEL)
    has_both = col(BOOSTED).isNotNull() & col(BASELINE).isNotNull()
    metrics_by_model = {
        name: [
            count(name).alias("n_rows"),
            count_if(has_both).alias("n_common"),
            metrics.null_to_nan(
                metrics.wmape(y, col(name), where=col(name).isNotNull())
            ).alias("wmape"),
            metrics.null_to_nan(metrics.wmape(y, col(name), where=has_both)).alias(
                "common_wmape"
            ),
        ]
        for name in (BOOSTED, BASELINE)
    }
    passed = when(
        col("model") == BOOSTED, metrics.is_within_threshold(col("wmape"), threshold)
    )
    return predictions_df.select(explode_cases("model", metrics_by_model)).withColumn(
        "passed", passed
    )


def _score_with_models(
    df: DataFrame, models: Sequence[TreeModel]
) -> tuple[DataFrame, list[Column]]:
    """Score with all models in one Python worker round trip; return the result and its prediction columns."""
    predictions = {f"yhat_{i}": model.predict() for i, model in enumerate(models)}
    return df.withColumns(predictions), [col(name) for name in predictions]


def _model_metadata_columns(model: TreeModel, *fields: str) -> list[Column]:
    return [
        lit(getattr(model, name)).cast(MODELS_SCHEMA[name]).alias(name)
        for name in fields
    ]


def gate_errors(holdout_df: DataFrame, models: Sequence[TreeModel]) -> list[float]:
    """Compute each model's gate WMAPE in one pass over the holdout. Values are NaN if the holdout is empty."""
    scored_df, prediction_cols = _score_with_models(holdout_df, models)
    return (
        list(
            scored_df.agg(
                *(metrics.gate_wmape(col(LABEL), yhat) for yhat in prediction_cols)
            ).first()
        )
        if models
        else []
    )


def leaderboard(holdout_df: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Compute all five error metrics per model and rank by MAE, then model ID. An empty holdout returns no rows."""
    y = col(LABEL)
    scored_df, prediction_cols = _score_with_models(holdout_df, models)
    entries = (
        struct(
            F.round(metrics.mae(y, yhat), RANKING_DECIMALS).alias("ranked_by"),
            *_model_metadata_columns(
                model, "model_id", "display_name", "model_version"
            ),
            count("*").alias("n_rows"),
            *metrics.error_metrics(y, yhat),
        )
        for model, yhat in zip(models, prediction_cols)
    )
    ranked_df = scored_df.select(
        posexplode(sort_array(array(*entries))).alias("place", "entry")
    )
    return (
        ranked_df.select("entry.*", (col("place") + 1).alias("model_rank"))
        .drop("ranked_by")
        .filter("n_rows > 0")
    )


def weekly_gate(
    labelled_df: DataFrame,
    models: Sequence[TreeModel],
    threshold: float = WMAPE_THRESHOLD,
) -> DataFrame:
    """Evaluate the quality gate for each model and week of a labelled DataFrame.

    Errors are pre-aggregated by series and week within the existing partitions, which also gives the series count.
    """
    y = col(LABEL)
    scored_df, prediction_cols = _score_with_models(labelled_df, models)
    error_totals = (
        struct(
            *_model_metadata_columns(model, "model_id", "model_version"),
            F.sum(F.abs(yhat - y)).alias("abs_error"),
            F.sum(yhat - y).alias("error"),
        )
        for model, yhat in zip(models, prediction_cols)
    )
    series_weekly_df = scored_df.groupBy(
        *SERIES_KEYS, calendar.week_start("ds").alias("week_start")
    ).agg(
        count("*").alias("n_rows"),
        F.sum(F.abs(y)).alias("demand"),
        inline(array(*error_totals)),
    )
    weekly_df = series_weekly_df.groupBy("model_id", "model_version", "week_start").agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_series"),
        metrics.floored_error_ratio(col("abs_error"), col("demand")).alias("wmape"),
        metrics.floored_error_ratio(col("error"), col("demand")).alias("bias"),
    )
    return weekly_df.withColumn(
        "passed", metrics.is_within_threshold(col("wmape"), threshold)
    )


def naive_benchmark(
    features_df: DataFrame, model: TreeModel, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Benchmark the model against naive forecasts on the holdout for each label type."""
    labelled_df = stage(
        with_all_labels(features_df).select("ds", *MODEL_FEATURES, *LABELS), "benchmark"
    )
    results = {}
    for label_kind in LABELS:
        split = split_by_date(
            labelled_df.filter(col(label_kind).isNotNull()), holdout_days
        )
        train_mean = split.train.agg(zeroifnull(avg(label_kind))).scalar()
        predictors = {
            name: naive_forecast(feature) for name, feature in NAIVE_PREDICTORS.items()
        }
        predictors |= {"train_mean": train_mean, BOOSTED: model.predict()}
        metrics_by_predictor = {
            name: [
                count("*").alias("n_rows"),
                *metrics.error_metrics(col(label_kind), col(name)),
            ]
            for name in predictors
        }
        results[label_kind] = split.holdout.withColumns(predictors).select(
            explode_cases("predictor", metrics_by_predictor)
        )
    return union_with_source(results, "label_kind")

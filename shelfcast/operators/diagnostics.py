"""Model diagnostics: error breakdowns and their causes in the data or feature definitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    row_number,
    try_divide,
)

from shelfcast.functions import metrics, windows
from shelfcast.functions.numeric import TOLERANCE, correlation, differs
from shelfcast.models.trees import TreeModel
from shelfcast.operators.evaluation import RANKING_DECIMALS
from shelfcast.operators.features import OFFLINE, feature_table, moving_averages
from shelfcast.operators.frames import explode_cases, fill_missing_groups
from shelfcast.operators.labels import LABELS, forward_label, labelled, with_all_labels
from shelfcast.operators.panel import drop_null_ids
from shelfcast.operators.profiling import QUANTILE_ACCURACY
from shelfcast.operators.requests import MISSING_FEATURE_DEFAULT
from shelfcast.operators.stockouts import with_stockouts
from shelfcast.schema import (
    HORIZON,
    LABEL,
    MODEL_FEATURES,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
)
from shelfcast.sources.staging import stage

# Grouping keys for each level of the hierarchy.
AGGREGATION_LEVELS = {
    "series": SERIES_KEYS,
    "store": ["store_id"],
    "sku": ["sku_id"],
    "chain": [],
}


def with_yhat(df: DataFrame, model: TreeModel) -> DataFrame:
    """Add the model's prediction as ``yhat``."""
    return df.withColumn("yhat", model.predict())


def errors_by_series(scored_df: DataFrame) -> DataFrame:
    """Compute all five error metrics for each series."""
    metric_cols = metrics.error_metrics(col(LABEL), col("yhat"))
    return scored_df.groupBy(*SERIES_KEYS).agg(count("*").alias("n_rows"), *metric_cols)


def errors_by_level(scored_df: DataFrame) -> DataFrame:
    """Compute all five error metrics on daily totals per series, store, SKU and chain, where errors can offset."""
    keys_by_grain = {
        grain: [
            col(name) if name in keys else lit(None).cast("string").alias(name)
            for name in SERIES_KEYS
        ]
        for grain, keys in AGGREGATION_LEVELS.items()
    }
    daily_totals_df = (
        scored_df.select(explode_cases("grain", keys_by_grain), "ds", LABEL, "yhat")
        .groupBy("grain", *SERIES_DAY_KEYS)
        .agg(F.sum(LABEL).alias("y"), F.sum("yhat").alias("yhat"))
    )
    metric_cols = metrics.error_metrics(col("y"), col("yhat"))
    summary_df = daily_totals_df.groupBy("grain").agg(
        count("*").alias("n_cells"), *metric_cols
    )
    return fill_missing_groups(
        summary_df, "grain", AGGREGATION_LEVELS, counts=["n_cells"]
    )


def worst_series(scored_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each store's ``top_n`` SKUs by total absolute error, with their share of the store's error.

    Store totals come from a join so that the rank is the only window function. Spark can then limit each task's
    rows to the top N before shuffling a large store's SKUs into one partition.
    """
    series_errors_df = scored_df.groupBy(*SERIES_KEYS).agg(
        F.sum(F.abs(col("yhat") - col(LABEL))).alias("abs_error"),
        F.sum(F.abs(LABEL)).alias("demand"),
    )
    series_errors_df = stage(series_errors_df, "series-errors")
    rank_window = Window.partitionBy("store_id").orderBy(
        F.round("abs_error", RANKING_DECIMALS).desc(), "sku_id"
    )
    worst_df = series_errors_df.withColumn(
        "error_rank", row_number().over(rank_window)
    ).filter(col("error_rank") <= top_n)
    store_errors_df = series_errors_df.groupBy("store_id").agg(
        F.sum("abs_error").alias("store_error")
    )
    share = try_divide("abs_error", "store_error").alias("error_share")
    return worst_df.join(store_errors_df, "store_id").select(
        "store_id", "error_rank", "sku_id", "abs_error", "demand", share
    )


def error_quantiles(
    scored_df: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of absolute error per store, using sketches merged across tasks."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        F.abs(col("yhat") - col(LABEL)), probabilities, QUANTILE_ACCURACY
    )
    quantile_cols = (
        quantiles[i].alias(f"p{percentile}") for i, percentile in enumerate(percentiles)
    )
    return scored_df.groupBy("store_id").agg(count("*").alias("n_rows"), *quantile_cols)


def absent_feature_impact(holdout_df: DataFrame, model: TreeModel) -> DataFrame:
    """Compute errors with each feature in turn replaced by its serving default; ``none`` replaces no feature."""
    variants = {
        name: model.predict(**{name: lit(MISSING_FEATURE_DEFAULT)})
        for name in MODEL_FEATURES
    }
    variants["none"] = model.predict()
    predictions_df = holdout_df.select(
        LABEL, *(yhat.alias(name) for name, yhat in variants.items())
    )
    metrics_by_variant = {
        name: [
            count_if(differs(col(name), col("none"))).alias("changed_rows"),
            *metrics.error_metrics(col(LABEL), col(name), ["wmape", "bias"]),
        ]
        for name in variants
    }
    return predictions_df.select(
        explode_cases("absent_feature", metrics_by_variant)
    ).fillna(float("nan"), ["wmape", "bias"])


def stockout_bias(panel_df: DataFrame, model: TreeModel) -> DataFrame:
    """Compute forward-label errors, grouped by whether a row's trailing and following weeks contain a stockout."""
    stockout_flags = {
        "stockout_before": windows.aggregate_over_days(
            "bool_or(in_stockout)", 1 - HORIZON, 0
        ),
        "stockout_after": windows.aggregate_over_days(
            "bool_or(in_stockout)", 1, HORIZON
        ).eqNullSafe(True),
    }
    scored_df = with_yhat(
        labelled(
            feature_table(with_stockouts(panel_df).withColumns(stockout_flags)),
            forward_label,
        ),
        model,
    )
    metric_cols = metrics.error_metrics(col(LABEL), col("yhat"), ["wmape", "bias"])
    return scored_df.groupBy(*stockout_flags).agg(
        count("*").alias("n_rows"), *metric_cols
    )


def feature_convention_skew(panel_df: DataFrame, model: TreeModel) -> DataFrame:
    """Measure the skew in features and predictions between the offline and warehouse conventions.

    Both conventions keep the same rows, so they are computed in one DataFrame to avoid a join.
    """
    offline_features = moving_averages(OFFLINE) | {
        "week_of_year": OFFLINE.week_of_year("ds")
    }
    combined_df = feature_table(
        drop_null_ids(panel_df).withColumns(
            {f"offline_{name}": expr for name, expr in offline_features.items()}
        )
    )
    offline_yhat = model.predict(
        **{name: col(f"offline_{name}") for name in offline_features}
    )
    combined_df = combined_df.withColumns(
        {"yhat": model.predict(), "offline_yhat": offline_yhat}
    )

    abs_diffs = {
        name: F.abs(col(name) - col(f"offline_{name}")).cast("double")
        for name in (*offline_features, "yhat")
    }
    skew_metrics = {
        name: [
            count(abs_diff).alias("n_pairs"),
            count_if(abs_diff > TOLERANCE).alias("n_different"),
            avg(abs_diff).alias("mean_abs_gap"),
            F.max(abs_diff).alias("max_abs_gap"),
        ]
        for name, abs_diff in abs_diffs.items()
    }
    return combined_df.select(explode_cases("measure", skew_metrics))


def label_leakage(features_df: DataFrame) -> DataFrame:
    """Correlate each feature with each label type. A stronger correlation with the placeholder indicates leakage."""
    labelled_df = with_all_labels(features_df).dropna(subset=list(LABELS))
    unpivoted_df = labelled_df.unpivot(
        list(LABELS), MODEL_FEATURES, "feature", "value"
    ).filter(col("value").isNotNull())
    correlations = (
        correlation(col("value"), col(label_kind)).alias(f"corr_{label_kind}")
        for label_kind in LABELS
    )
    summary_df = unpivoted_df.groupBy("feature").agg(
        count("*").alias("n_rows"), *correlations
    )
    return fill_missing_groups(summary_df, "feature", MODEL_FEATURES, counts=["n_rows"])

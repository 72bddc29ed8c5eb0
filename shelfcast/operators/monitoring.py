"""Production monitoring for stored forecasts, served predictions and incoming features."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    isnan,
    lit,
    posexplode,
    sequence,
    stddev_pop,
    struct,
    to_date,
    try_divide,
    when,
)

from shelfcast.functions import calendar, metrics, windows
from shelfcast.functions.numeric import TOLERANCE
from shelfcast.models.trees import TreeModel
from shelfcast.operators import forecast_runs
from shelfcast.operators.evaluation import BASELINE, BOOSTED, RANKING_DECIMALS
from shelfcast.operators.features import feature_table
from shelfcast.operators.frames import (
    join_lookup,
    filter_matching_days,
    null_safe_join_condition,
    fill_missing_groups,
)
from shelfcast.operators.panel import (
    aggregate_daily_totals,
    filter_sales_to_lookback,
    filter_observed_units,
)
from shelfcast.schema import (
    HORIZON,
    MODEL_FEATURES,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    WMAPE_THRESHOLD,
)
from shelfcast.sources.staging import stage

FAST_MOVER_UNITS = 2.0
RANGE_TOLERANCE = 1e-6

# Clients send features with three decimal places.
FEATURE_SKEW_TOLERANCE = 1e-3


def flag_divergent_forecasts(
    features_df: DataFrame,
    model: TreeModel,
    forecasts_df: DataFrame,
    threshold: float = 0.35,
) -> DataFrame:
    """Flag series whose tree forecast diverges from the latest baseline run, compared at the same origin date."""
    runs_df = stage(
        forecast_runs.get_latest_run_totals(forecasts_df).filter(
            col("baseline_yhat").isNotNull()
        ),
        "newest-runs",
    )
    matched_df = (
        filter_matching_days(features_df, runs_df)
        .join(runs_df, SERIES_DAY_KEYS)
        .select(
            *SERIES_KEYS,
            col("ds").alias("origin_ds"),
            "baseline_yhat",
            model.predict().alias("model_yhat")
        )
    )
    relative_diff = (col("model_yhat") - col("baseline_yhat")) / greatest(
        F.abs("baseline_yhat"), lit(1.0)
    )
    return matched_df.withColumns(
        {"gap": relative_diff, "flagged": F.abs(relative_diff) > threshold}
    )


def with_next_week_actuals(panel_df: DataFrame) -> DataFrame:
    """Build the feature table with ``y``: total units over the next seven calendar days, or null if any are missing."""
    n_days, units = (
        windows.aggregate_over_days(agg_expr, 1, HORIZON)
        for agg_expr in ("count(units)", "sum(units)")
    )
    return feature_table(panel_df.withColumn("y", when(n_days == HORIZON, units)))


def complete_runs(forecasts_df: DataFrame) -> DataFrame:
    """Return the origin date and total of each baseline run covering a series' full week, staged for reuse."""
    return stage(
        forecast_runs.run_totals(forecasts_df).filter(col("baseline_yhat").isNotNull()),
        "complete-runs",
    )


def build_weekly_backtest_rows(
    actuals_df: DataFrame, model: TreeModel, runs_df: DataFrame
) -> DataFrame:
    """Join ``with_next_week_actuals`` to ``complete_runs`` on series and origin date, adding both forecasts per run."""
    matched_df = filter_matching_days(
        actuals_df.filter(col("y").isNotNull()), runs_df
    ).join(runs_df, SERIES_DAY_KEYS)
    return matched_df.withColumns(
        {BASELINE: col("baseline_yhat"), BOOSTED: model.predict()}
    )


def compare_weekly_errors(
    panel_df: DataFrame, model: TreeModel, forecasts_df: DataFrame
) -> DataFrame:
    """Compare both models' errors for fast and slow movers, on weeks with a complete baseline run and actuals."""
    segment = when(col("units_ma_28") >= FAST_MOVER_UNITS, "fast").otherwise("slow")
    backtest_df = build_weekly_backtest_rows(
        with_next_week_actuals(panel_df), model, complete_runs(forecasts_df)
    ).withColumn("segment", segment)
    backtest_df = backtest_df.unpivot(
        ["segment", "y"], [BASELINE, BOOSTED], "model", "yhat"
    )
    metric_cols = metrics.error_metrics(col("y"), col("yhat"), ["mae", "wmape", "bias"])
    return backtest_df.groupBy("segment", "model").agg(
        count("*").alias("n_cases"), *metric_cols
    )


def get_actuals_in_forecast_range(
    sales_df: DataFrame, forecasts_df: DataFrame
) -> DataFrame:
    """Return daily units within each series' forecast date range. Sales are filtered before aggregation."""
    date_ranges_df = forecasts_df.groupBy(*SERIES_KEYS).agg(
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")
    )
    date_ranges_df = stage(date_ranges_df, "forecast-spans").alias("spans")
    start_date, end_date = date_ranges_df.agg(
        F.min("first_ds"), F.max("last_ds")
    ).first()
    sales_df = (
        filter_sales_to_lookback(sales_df, end_date, (end_date - start_date).days)
        if end_date
        else sales_df.limit(0)
    )
    join_condition = [
        *null_safe_join_condition("sales", "spans", SERIES_KEYS),
        to_date("sale_date").between(col("first_ds"), col("last_ds")),
    ]
    return filter_observed_units(
        aggregate_daily_totals(
            sales_df.alias("sales").join(date_ranges_df, join_condition, "left_semi")
        )
    )


def compute_error_by_lead_time(
    sales_df: DataFrame, forecasts_df: DataFrame
) -> DataFrame:
    """Compute daily forecast errors by lead time, the number of days from issue date to forecast date."""
    lead_days = datediff("ds", to_date("issued_at"))
    future_df = forecasts_df.filter(lead_days >= 1).select(
        *SERIES_DAY_KEYS, "issued_at", "yhat"
    )
    metric_cols = metrics.error_metrics(col("units"), col("yhat"))
    matched_df = future_df.distinct().join(
        get_actuals_in_forecast_range(sales_df, future_df), SERIES_DAY_KEYS
    )
    return matched_df.groupBy(lead_days.alias("lead_days")).agg(
        count("*").alias("n_rows"), *metric_cols
    )


def interval_coverage(sales_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    """Compute coverage and mean width of the latest intervals per store, with counts of actuals below and above."""
    intervals_df = forecast_runs.get_latest_daily_forecasts(forecasts_df).dropna(
        subset=["yhat_lower", "yhat_upper"]
    )
    units = col("units")
    lower = col("yhat_lower")
    upper = col("yhat_upper")
    matched_df = intervals_df.join(
        get_actuals_in_forecast_range(
            sales_df, forecasts_df.dropna(subset=["yhat_lower", "yhat_upper"])
        ),
        SERIES_DAY_KEYS,
    )
    return matched_df.groupBy("store_id").agg(
        count("*").alias("n_rows"),
        count_if(units < lower).alias("n_below"),
        count_if(units > upper).alias("n_above"),
        avg(units.between(lower, upper).cast("int")).alias("coverage"),
        avg(upper - lower).alias("mean_width"),
    )


def compute_daily_store_errors(
    matched_df: DataFrame, threshold: float = WMAPE_THRESHOLD
) -> DataFrame:
    """Compute errors per store and day from series-level ``units`` and ``yhat``, flagging WMAPE above the threshold."""
    units, yhat = col("units"), col("yhat")
    daily_df = matched_df.groupBy("store_id", "ds").agg(
        count("*").alias("n_series"),
        F.sum(units).alias("units"),
        F.sum(F.abs(yhat - units)).alias("abs_error"),
        metrics.wmape(units, yhat).alias("wmape"),
    )
    return daily_df.withColumn(
        "alert", ~isnan("wmape") & (F.round("wmape", RANKING_DECIMALS) > threshold)
    )


def compute_serving_accuracy(
    responses_df: DataFrame, panel_df: DataFrame, as_of: date
) -> DataFrame:
    """Compute errors against actual sales per store for served predictions whose forecast week has ended.

    Sales are read only after the earliest request date. Requests are deduplicated by series and day so that
    actuals are looked up once per key.
    """
    requests_df = responses_df.select(
        *SERIES_KEYS, to_date("received_at").alias("asked_on"), "yhat"
    )
    requests_df = stage(
        requests_df.filter(col("asked_on") <= as_of - timedelta(HORIZON)), "responses"
    )
    sales_df = filter_observed_units(panel_df).filter(
        col("ds") > requests_df.agg(F.min("asked_on")).first()[0]
    )

    join_keys = [*SERIES_KEYS, "asked_on"]
    horizon_dates = sequence(date_add("asked_on", 1), date_add("asked_on", HORIZON))
    forecast_days_df = (
        requests_df.select(*join_keys)
        .distinct()
        .withColumn("ds", explode(horizon_dates))
    )
    actuals_df = (
        forecast_days_df.join(sales_df, SERIES_DAY_KEYS)
        .groupBy(*join_keys)
        .agg(F.sum("units").alias("y"))
    )
    metric_cols = metrics.error_metrics(
        col("y"), col("yhat"), ["wmape", "bias"], where=col("y").isNotNull()
    )
    joined_df = join_lookup(requests_df, actuals_df, join_keys, "left")
    return joined_df.groupBy("store_id").agg(
        count("*").alias("n_requests"), count("y").alias("n_matched"), *metric_cols
    )


def compute_feature_drift(
    request_items_df: DataFrame, train_df: DataFrame
) -> DataFrame:
    """Compare request feature values with the training distribution, per week and feature.

    ``shift`` is the difference in means, measured in training standard deviations.
    """
    profiles = []
    for name in MODEL_FEATURES:
        value = col(name).cast("double")
        stats = {
            "mean": avg(value),
            "spread": stddev_pop(value),
            "low": F.min(value),
            "high": F.max(value),
        }
        profiles.append(
            struct(*(stat.alias(stat_name) for stat_name, stat in stats.items()))
        )
    train_profile_df = train_df.select(
        posexplode(array(*profiles)).alias("slot", "trained")
    )

    week_start = calendar.week_start("received_at").alias("week_start")
    request_values_df = request_items_df.select(
        week_start, posexplode("features").alias("slot", "value")
    )
    value = col("value")
    train_min = col("trained.low")
    train_max = col("trained.high")
    train_mean = F.max("trained.mean")
    train_stddev = F.max(
        when(train_max - train_min >= TOLERANCE, col("trained.spread"))
    )
    # The training profile is safe to broadcast: it has exactly one row per model feature.
    joined_df = request_values_df.join(broadcast(train_profile_df), "slot")
    return joined_df.groupBy(
        "week_start", lit(MODEL_FEATURES)[col("slot")].alias("feature")
    ).agg(
        count(value).alias("n_present"),
        count_if(value.isNull()).alias("n_absent"),
        count_if(
            (value < train_min - RANGE_TOLERANCE)
            | (value > train_max + RANGE_TOLERANCE)
        ).alias("n_out_of_range"),
        avg(value).alias("request_mean"),
        train_mean.alias("train_mean"),
        try_divide(avg(value) - train_mean, train_stddev).alias("shift"),
    )


def compute_feature_skew(
    request_items_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Measure training-serving skew per feature by comparing requests with the feature table on series and day.

    Unlike drift, this detects a client that computes a feature differently even when the distributions match.
    """
    requests_df = stage(
        request_items_df.select(
            *SERIES_KEYS, to_date("received_at").alias("ds"), "features"
        ),
        "sent-features",
    )
    stored_features = array(
        *(col(name).cast("double") for name in MODEL_FEATURES)
    ).alias("stored")
    stored_df = filter_matching_days(features_df, requests_df).select(
        *SERIES_DAY_KEYS, stored_features
    )
    matched_df = join_lookup(requests_df, stored_df, SERIES_DAY_KEYS).withColumn(
        "feature", lit(MODEL_FEATURES)
    )
    diff = col("features") - col("stored")
    summary_df = (
        matched_df.select(inline(arrays_zip("feature", "features", "stored")))
        .groupBy("feature")
        .agg(
            count(diff).alias("n_pairs"),
            count_if(F.abs(diff) > FEATURE_SKEW_TOLERANCE).alias("n_different"),
            avg(diff).alias("mean_gap"),
            avg(F.abs(diff)).alias("mean_abs_gap"),
        )
    )
    return fill_missing_groups(
        summary_df, "feature", MODEL_FEATURES, counts=["n_pairs", "n_different"]
    )

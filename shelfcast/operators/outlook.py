"""Weekly demand forecasts from the latest sales of each series."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    date_add,
    element_at,
    greatest,
    lit,
    size,
    when,
    zeroifnull,
)

from shelfcast.functions import metrics, windows
from shelfcast.functions.numeric import TOLERANCE, safe_divide
from shelfcast.models import seasonal
from shelfcast.models.trees import TreeModel
from shelfcast.operators.evaluation import BASELINE, BOOSTED, RANKING_DECIMALS
from shelfcast.operators.features import (
    HISTORY_ROWS,
    features_from_history,
    is_newest,
    is_warmed_up,
    get_latest_rows,
    get_recent_history,
    with_features,
)
from shelfcast.operators.frames import (
    join_lookup,
    flag_matching_days,
    union_with_source,
)
from shelfcast.operators.monitoring import (
    complete_runs,
    build_weekly_backtest_rows,
    with_next_week_actuals,
)
from shelfcast.operators.panel import drop_null_ids, repartition_by_series
from shelfcast.schema import HORIZON, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.sources.staging import stage

RECENT_DAYS = 28

# Variance of a new series' log mean given one unit and one day of data, relative to the variance between series
# of the same product.
UNIT_NOISE, DAY_NOISE = 0.5, 0.05


def next_week(features: DataFrame, model: TreeModel) -> DataFrame:
    """Forecast each series' demand for the week after its latest feature row, even if that row is stale."""
    version = lit(model.model_version).cast("int").alias("model_version")
    return get_latest_rows(drop_null_ids(features)).select(
        *SERIES_DAY_KEYS, version, model.predict().alias("yhat")
    )


def select_best_forecast(
    panel: DataFrame, model: TreeModel, forecasts: DataFrame
) -> DataFrame:
    """Forecast next week per series: use the seasonal baseline if its stored runs had lower MAE, else the tree model."""
    runs = complete_runs(forecasts)
    # Flag the few rows to score while partitioned by series, so only those are shuffled with all their features.
    features = drop_null_ids(with_next_week_actuals(panel)).withColumn(
        "is_last", is_newest()
    )
    features = stage(flag_matching_days(features, runs, "is_origin"), "features")
    mae_exprs = (
        metrics.mae(col("y"), col(name)).alias(f"{name}_mae")
        for name in (BOOSTED, BASELINE)
    )
    backtest = build_weekly_backtest_rows(features.filter("is_origin"), model, runs)
    series_mae = stage(
        backtest.groupBy(*SERIES_KEYS).agg(count("*").alias("n_cases"), *mae_exprs),
        "track-record",
    )
    baseline_series = series_mae.filter(
        F.round("baseline_mae", RANKING_DECIMALS)
        < F.round("boosted_mae", RANKING_DECIMALS)
    )
    history = repartition_by_series(
        features.select(*SERIES_DAY_KEYS, "units"), features.count()
    )
    daily_baseline = seasonal.forecast(
        history.join(baseline_series, SERIES_KEYS, "left_semi")
    )
    baseline = daily_baseline.groupBy(*SERIES_KEYS).agg(F.sum("yhat").alias(BASELINE))
    candidates = (
        next_week(features.filter("is_last"), model)
        .join(series_mae, SERIES_KEYS, "left")
        .join(baseline, SERIES_KEYS, "left")
    )
    return candidates.select(
        *SERIES_DAY_KEYS,
        zeroifnull("n_cases").alias("n_cases"),
        "boosted_mae",
        "baseline_mae",
        when(col(BASELINE).isNull(), BOOSTED).otherwise(BASELINE).alias("model"),
        coalesce(BASELINE, "yhat").alias("yhat"),
    )


def _with_prior_units(new_series: DataFrame, established: DataFrame) -> DataFrame:
    """Add the prior ``usual_units``: the product's daily mean in established series, scaled by relative store size."""
    product_means = stage(
        established.groupBy("sku_id").agg(avg("units").alias("product_mean")),
        "product-means",
    )
    store_size = safe_divide(
        F.sum("units"), F.sum("product_mean"), above=TOLERANCE
    ).alias("store_size")
    store_sizes = (
        established.join(product_means, "sku_id").groupBy("store_id").agg(store_size)
    )
    enriched = join_lookup(
        new_series.join(product_means, "sku_id", "left"),
        store_sizes,
        ["store_id"],
        "left",
    )
    return enriched.withColumn(
        "usual_units", col("product_mean") * coalesce("store_size", lit(1.0))
    )


def forecast_cold_start(panel: DataFrame, as_of: date) -> DataFrame:
    """Forecast a week's demand for series with sales in the last four weeks but no feature row for the model.

    The daily mean is adjusted for the observed weekdays using the weekly seasonality of established series.
    It is then shrunk towards ``usual_units`` on a log scale, with stronger shrinkage for fewer days and units.
    """
    is_established = (
        bool_or("is_warmed_up").over(windows.series_window()).alias("is_established")
    )
    daily = with_features(drop_null_ids(panel)).withColumn(
        "is_warmed_up", is_warmed_up()
    )
    daily = daily.select(*SERIES_DAY_KEYS, "units", "dow", is_established).filter(
        col("units").isNotNull()
    )
    daily = stage(
        daily.filter(col("ds") > as_of - timedelta(RECENT_DAYS)), "recent-days"
    )
    established = daily.filter("is_established")

    dow_means = dict(established.rollup("dow").agg(avg(F.abs("units"))).collect())
    dow_factors = [
        dow_means[dow] / dow_means[None] if dow_means.get(dow) else 1.0
        for dow in range(1, 8)
    ]
    exposure = F.sum(element_at(lit(dow_factors), col("dow"))).alias("average_days")
    new_series = daily.filter(~col("is_established")).groupBy(*SERIES_KEYS)
    new_series = new_series.agg(
        count("*").alias("n_days"), F.sum("units").alias("units"), exposure
    ).filter(col("units") > 0)

    sample_mean = col("units") / col("average_days")
    prior = col("usual_units")
    noise_ratio = UNIT_NOISE / col("units") + DAY_NOISE / col("n_days")
    shrunk_mean = when(
        prior > TOLERANCE,
        sample_mean * F.pow(prior / sample_mean, noise_ratio / (1 + noise_ratio)),
    ).otherwise(sample_mean)
    forecast = _with_prior_units(new_series, established).withColumn(
        "yhat", HORIZON * shrunk_mean
    )
    return forecast.select(*SERIES_KEYS, "n_days", "units", "usual_units", "yhat")


def score_with_models(features: DataFrame, **models: TreeModel) -> DataFrame:
    """Score each row with every named model, returning predictions and model versions."""
    score_cols = {}
    for name, model in models.items():
        score_cols |= {
            f"{name}_version": lit(model.model_version).cast("int"),
            f"yhat_{name}": model.predict(),
        }
    return features.withColumns(score_cols).select(*SERIES_DAY_KEYS, *score_cols)


def forecast_weeks_recursively(
    panel: DataFrame, model: TreeModel, n_weeks: int = 4
) -> DataFrame:
    """Forecast ``n_weeks`` ahead, spreading each forecast evenly over its days and using it as history for the next.

    Forecast days carry forward the last actual price and assume no promotion; forecasts are floored at 0. Each series
    is held as one row with an array of recent units, so subsequent weeks need no shuffle.
    """
    series_history = get_recent_history(
        drop_null_ids(panel), "units", "avg_price", "promo_touches"
    )
    state = (
        series_history.filter(size("history") == HISTORY_ROWS)
        .select(
            *SERIES_KEYS,
            col("history.units").alias("recent_units"),
            col("history")[0].alias("newest"),
        )
        .select(
            *SERIES_KEYS,
            "recent_units",
            "newest.ds",
            "newest.avg_price",
            "newest.promo_touches",
        )
    )
    weekly_forecasts = {}
    for week in range(1, n_weeks + 1):
        features = state.withColumns(features_from_history(col("recent_units")))
        yhat = greatest(model.predict(), lit(0.0)).alias("yhat")
        # Stage the predictions, otherwise every task would keep one Python worker running per week.
        predictions = stage(features.select(*state.columns, yhat), f"week-{week}")
        weekly_forecasts[week] = predictions.select(
            *SERIES_KEYS, col("ds").alias("origin_ds"), "yhat"
        )
        state = predictions.select(
            *SERIES_KEYS,
            concat(array_repeat(col("yhat") / HORIZON, HORIZON), "recent_units").alias(
                "recent_units"
            ),
            date_add("ds", HORIZON).alias("ds"),
            "avg_price",
            lit(0).alias("promo_touches"),
        )
    return union_with_source(weekly_forecasts, "week_no").select(
        *SERIES_KEYS, "week_no", "origin_ds", "yhat"
    )

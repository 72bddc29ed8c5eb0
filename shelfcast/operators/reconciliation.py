"""Hierarchical forecast reconciliation across the series, store, product and chain levels."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    floor,
    greatest,
    lit,
    when,
    zeroifnull,
)

from shelfcast.functions.numeric import safe_divide
from shelfcast.operators.frames import null_safe_join_condition
from shelfcast.schema import HORIZON, SERIES_KEYS
from shelfcast.sources.staging import stage

# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.6
NUM_ITERATIONS = 20


def _aggregate_by_level(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate at store, product and chain level, with rolled-up ids set to null. Empty input yields no chain row."""
    grain = (
        when(col("store_id").isNotNull(), "store")
        .when(col("sku_id").isNotNull(), "sku")
        .otherwise("chain")
    )
    totals = df.groupingSets([["store_id"], ["sku_id"], []], *SERIES_KEYS).agg(
        count("*").alias("n_rows"), *aggregates
    )
    return totals.filter(col("n_rows") > 0).drop("n_rows").withColumn("grain", grain)


def direct_forecasts(panel: DataFrame, as_of: date) -> DataFrame:
    """Forecast a week's ``base_yhat`` for each store, product and the chain by exponential smoothing of daily totals.

    Days in a week share one weight, so weekly seasonality cancels out. Missing days after the first sale count as 0.
    """
    age_days = datediff(lit(as_of), "ds")
    weighted_units = F.sum(col("units") * F.pow(WEEKLY_DECAY, floor(age_days / 7)))
    level_totals = _aggregate_by_level(
        panel, weighted_units.alias("units"), (F.max(age_days) + 1).alias("n_days")
    )
    partial_week_weight = F.pow(WEEKLY_DECAY, floor(col("n_days") / 7))
    total_weight = (
        7 * (1 - partial_week_weight) / (1 - WEEKLY_DECAY)
        + col("n_days") % 7 * partial_week_weight
    )
    yhat = greatest(HORIZON * col("units") / total_weight, lit(0.0))
    return level_totals.select("grain", *SERIES_KEYS, yhat.alias("base_yhat"))


def _apply_scale_factors(series: DataFrame, factors: DataFrame, key: str) -> DataFrame:
    return series.join(factors, key).select(
        *SERIES_KEYS, "base_yhat", (col("yhat") * col("factor")).alias("yhat")
    )


def _compute_scale_factors(
    series: DataFrame, targets: DataFrame, key: str
) -> DataFrame:
    """Compute the factor that scales each store's or product's series to its target, or 0 if they sum to 0."""
    totals = series.groupBy(key).agg(F.sum("yhat").alias("total")).join(targets, key)
    return stage(
        totals.select(
            key, zeroifnull(safe_divide(col("target"), col("total"))).alias("factor")
        ),
        "factors",
    )


def reconcile(
    forecast: DataFrame, panel: DataFrame, as_of: date, rounds: int = NUM_ITERATIONS
) -> DataFrame:
    """Reconcile forecasts of series active in the last week with direct forecasts for their stores and products.

    Both sets of direct forecasts are first scaled to the chain total. Each round of iterative proportional fitting
    then scales the series to the product targets and to the store targets. Returns one row per series, store, product
    and the chain, with its own ``base_yhat`` and the total ``yhat`` of its series.
    """
    base_yhat = greatest("yhat", lit(0.0))
    active = forecast.filter(col("ds") > as_of - timedelta(HORIZON))
    series = stage(
        active.select(
            *SERIES_KEYS, base_yhat.alias("base_yhat"), base_yhat.alias("yhat")
        ),
        "series-forecasts",
    )
    direct = stage(
        direct_forecasts(panel.join(series, SERIES_KEYS, "left_semi"), as_of),
        "direct-forecasts",
    )
    grain_totals = dict(direct.groupBy("grain").sum("base_yhat").collect())

    def get_targets(grain: str, key: str) -> DataFrame:
        chain_scale = (
            grain_totals["chain"] / grain_totals[grain] if grain_totals[grain] else 0.0
        )
        return direct.filter(col("grain") == grain).select(
            key, (col("base_yhat") * chain_scale).alias("target")
        )

    # Each fitted value is the base forecast times a product factor and a store factor, so only factors are staged.
    store_scaled = fitted = series
    for _ in range(rounds if grain_totals else 0):
        product_scaled = _apply_scale_factors(
            series,
            _compute_scale_factors(
                store_scaled, get_targets("sku", "sku_id"), "sku_id"
            ),
            "sku_id",
        )
        store_factors = _compute_scale_factors(
            product_scaled, get_targets("store", "store_id"), "store_id"
        )
        store_scaled, fitted = (
            _apply_scale_factors(df, store_factors, "store_id")
            for df in (series, product_scaled)
        )

    totals = _aggregate_by_level(fitted, F.sum("yhat").alias("yhat")).alias("totals")
    level_forecasts = (
        direct.alias("direct")
        .join(totals, null_safe_join_condition("direct", "totals", SERIES_KEYS))
        .select("direct.*", "yhat")
    )
    return level_forecasts.unionByName(fitted.withColumn("grain", lit("series")))

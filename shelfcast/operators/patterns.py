"""Patterns in observed daily units: seasonality, autocorrelation, outliers, and holiday and promotion lift."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    dayofweek,
    explode,
    greatest,
    lit,
    median,
    month,
    posexplode,
    to_date,
    try_divide,
    when,
)

from shelfcast.functions import windows
from shelfcast.functions.numeric import TOLERANCE, correlation, safe_divide
from shelfcast.operators.features import LAGS
from shelfcast.operators.panel import (
    build_daily_panel,
    filter_days_to_lookback,
    filter_observed_units,
)
from shelfcast.schema import SERIES_KEYS, SERIES_DAY_KEYS

OUTLIER_MAD_THRESHOLD = 6.0


def _aggregate_by_season(observed: DataFrame, season_col: str) -> DataFrame:
    """Count days and sum units per series and season, adding the series' overall daily mean as ``usual``."""
    totals = observed.groupBy(*SERIES_KEYS, season_col).agg(
        count("*").alias("n_days"), F.sum("units").alias("units")
    )
    window = windows.series_window()
    return totals.withColumn(
        "usual", F.sum("units").over(window) / F.sum("n_days").over(window)
    )


def weekly_seasonality(observed: DataFrame) -> DataFrame:
    """Compute mean units per series and weekday, and their ratio to the series' overall daily mean."""
    mean_units = col("units") / col("n_days")
    return _aggregate_by_season(
        observed.withColumn("dow", dayofweek("ds")), "dow"
    ).select(
        *SERIES_KEYS,
        "dow",
        "n_days",
        mean_units.alias("mean_units"),
        try_divide(mean_units, "usual").alias("seasonal_index"),
    )


def yearly_seasonality(observed: DataFrame) -> DataFrame:
    """Compare units per product and month of year with the units expected from the same stores' daily means."""
    series_totals = _aggregate_by_season(
        observed.withColumn("month_of_year", month("ds")), "month_of_year"
    )
    product_totals = series_totals.groupBy("sku_id", "month_of_year").agg(
        F.sum("n_days").alias("series_days"),
        F.sum("units").alias("units"),
        F.sum(col("n_days") * col("usual")).alias("usual_units"),
    )
    return product_totals.withColumn(
        "seasonal_index", safe_divide(col("units"), col("usual_units"), above=TOLERANCE)
    )


def autocorrelation(observed: DataFrame, max_lag: int = max(LAGS)) -> DataFrame:
    """Compute the autocorrelation of units at lags of 1 to ``max_lag`` rows, for series longer than ``max_lag``."""
    lagged_units = array(
        *(
            F.lag("units", lag).over(windows.ordered_series_window())
            for lag in range(1, max_lag + 1)
        )
    )
    daily = observed.withColumns(
        {"earlier": lagged_units, "n_days": count("*").over(windows.series_window())}
    )
    pairs = daily.filter(col("n_days") > max_lag).select(
        *SERIES_KEYS, "units", posexplode("earlier").alias("at", "past")
    )
    return pairs.groupBy(*SERIES_KEYS, (col("at") + 1).alias("lag_rows")).agg(
        count("past").alias("n_pairs"),
        correlation(when(col("past").isNotNull(), col("units")), col("past")).alias(
            "autocorrelation"
        ),
    )


def detect_outliers(
    observed: DataFrame, threshold: float = OUTLIER_MAD_THRESHOLD
) -> DataFrame:
    """Return days whose units are more than ``threshold`` median absolute deviations (MAD) from the series median.

    The MAD is floored at one unit, otherwise every sale of a slow-moving product would be an outlier.
    """
    window = windows.series_window()
    deviation = col("units") - col("median_units")
    return (
        observed.select(
            *SERIES_DAY_KEYS,
            "units",
            median("units").over(window).alias("median_units"),
        )
        .withColumn("mad", median(F.abs(deviation)).over(window))
        .withColumn("score", deviation / greatest("mad", lit(1.0)))
        .filter(F.abs("score") > threshold)
    )


def holiday_lift(sales: DataFrame, holidays: DataFrame, as_of: date) -> DataFrame:
    """Compute lift per product and holiday in the lookback, relative to non-holidays one week before and after.

    Only sales on those dates are aggregated. The date list collected to the driver is bounded by the lookback.
    """
    candidate_dates = holidays.select(
        explode(array(*(date_add("ds", offset) for offset in (-7, 0, 7)))).alias("ds")
    )
    comparison_dates = (
        filter_days_to_lookback(candidate_dates, as_of)
        .agg(collect_set("ds"))
        .first()[0]
    )
    observed = filter_observed_units(
        build_daily_panel(
            sales.filter(to_date("sale_date").isin(comparison_dates)), as_of
        )
    )
    daily = observed.join(holidays, "ds", "left")

    units_before, units_after = (
        windows.aggregate_over_days(
            "max(if(holiday IS NULL, units, NULL))", offset, offset
        )
        for offset in (-7, 7)
    )
    with_baseline = daily.withColumn(
        "usual", coalesce((units_before + units_after) / 2, units_before, units_after)
    )
    product_totals = (
        with_baseline.dropna(subset=["holiday", "usual"])
        .groupBy("sku_id", "holiday")
        .agg(
            count("*").alias("series_days"),
            F.sum("units").alias("units"),
            F.sum("usual").alias("usual_units"),
        )
    )
    return product_totals.withColumn(
        "lift", safe_divide(col("units"), col("usual_units"))
    )


def promo_lift(observed: DataFrame) -> DataFrame:
    """Compare mean units and price on promotion days with regular days, for series that have both."""
    is_promo = col("promo_touches") > 0
    is_regular = col("promo_touches") == 0
    promo_units, regular_units = (
        avg(when(condition, col("units"))) for condition in (is_promo, is_regular)
    )
    promo_price, regular_price = (
        avg(when(condition, col("avg_price"))) for condition in (is_promo, is_regular)
    )
    series_stats = observed.groupBy(*SERIES_KEYS).agg(
        count_if(is_promo).alias("promo_days"),
        count_if(is_regular).alias("regular_days"),
        promo_units.alias("promo_units"),
        regular_units.alias("regular_units"),
        safe_divide(promo_units, regular_units).alias("lift"),
        safe_divide(promo_price, regular_price).alias("price_ratio"),
    )
    return series_stats.filter((col("promo_days") > 0) & (col("regular_days") > 0))

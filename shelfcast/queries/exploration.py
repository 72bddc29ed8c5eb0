"""Exploratory sales queries: data quality, coverage, seasonality, outliers and stock-outs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from shelfcast.operators import patterns, profiling, stockouts
from shelfcast.operators.demand_index import demand_index
from shelfcast.operators.labels import placeholder_label
from shelfcast.operators.panel import (
    partition_for_series_windows,
    filter_sales_to_lookback,
)
from shelfcast.queries.snapshot import AS_OF, Snapshot
from shelfcast.schema import LABEL, MODEL_FEATURES, SERIES_DAY_KEYS

RECENT_DAYS = 180


def recent_units_rollup(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return units per series and day over the last six months for exploratory analysis."""
    return (
        Snapshot(spark, data_dir, as_of)
        .panel(RECENT_DAYS)
        .select(*SERIES_DAY_KEYS, "units")
    )


def total_units_by_day(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate chain-wide units sold by day over the last six months."""
    recent_sales = filter_sales_to_lookback(
        Snapshot(spark, data_dir).sales(), as_of, RECENT_DAYS
    )
    return recent_sales.groupBy(to_date("sale_date").alias("ds")).agg(
        F.sum("units_sold").alias("units")
    )


def panel_counts(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count rows, series and days at each stage from raw sales to train and holdout, to show where data is dropped."""
    return profiling.compute_stage_counts(Snapshot(spark, data_dir).sales(), as_of)


def pos_quality_profile(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count duplicate, incomplete, negative, future-dated and late-arriving raw sales rows per store."""
    return profiling.profile_feed_quality(Snapshot(spark, data_dir).sales(), as_of)


def sales_arrival_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Profile each store's sales ingestion latency to show how long a day's features take to stabilize."""
    return profiling.compute_arrival_curve(
        filter_sales_to_lookback(Snapshot(spark, data_dir).sales(), as_of)
    )


def series_coverage(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report each series' date range, gaps, zero-sales days and mean demand."""
    return profiling.series_coverage(
        partition_for_series_windows(Snapshot(spark, data_dir, as_of).observed())
    )


def assortment_coverage(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report series and demand coverage for the tree model and the baseline, by store and by product."""
    return profiling.assortment_coverage(Snapshot(spark, data_dir, as_of).series())


def approx_series_counts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate distinct counts of stores, products and series with sales, per month and overall."""
    return profiling.estimate_active_series(
        filter_sales_to_lookback(Snapshot(spark, data_dir).sales(), as_of)
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate percentiles of each feature and the label in the training set, for profiling and binning."""
    train = Snapshot(spark, data_dir, as_of).frames(placeholder_label).train
    return profiling.estimate_percentiles(train, [*MODEL_FEATURES, LABEL])


def weekly_seasonality(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each series' day-of-week seasonality relative to its daily mean."""
    return patterns.weekly_seasonality(Snapshot(spark, data_dir, as_of).observed())


def yearly_seasonality(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each product's month-of-year seasonality, adjusted for the size of the stores that sell it."""
    return patterns.yearly_seasonality(Snapshot(spark, data_dir, as_of).observed())


def lag_autocorrelation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each series' autocorrelation at lags of 1 to 28 rows to identify predictive lags."""
    return patterns.autocorrelation(
        partition_for_series_windows(Snapshot(spark, data_dir, as_of).observed())
    )


def demand_outliers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Detect daily demand outliers relative to the series median, such as bulk orders."""
    return patterns.detect_outliers(
        partition_for_series_windows(Snapshot(spark, data_dir, as_of).observed())
    )


def stockout_runs(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Find runs of three or more zero-sales days in series that normally sell, and estimate the lost demand."""
    return stockouts.stockout_runs(Snapshot(spark, data_dir, as_of).series())


def holiday_lift(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute demand lift per holiday and product, relative to the same weekday in neighbouring weeks."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return patterns.holiday_lift(snapshot.sales(), snapshot.holidays(), as_of)


def promo_lift(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compare each series' demand and price between promotion days and regular days."""
    return patterns.promo_lift(Snapshot(spark, data_dir, as_of).observed())


def chain_demand_index(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute a chain-wide, like-for-like daily demand index, normalized to a mean of 1."""
    return demand_index(Snapshot(spark, data_dir, as_of).observed())

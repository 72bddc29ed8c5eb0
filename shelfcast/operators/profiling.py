"""Data profiling for the sales feed and derived datasets: quality, coverage and distributions."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    lit,
    percentile_approx,
    posexplode,
    struct,
    substring,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.functions import calendar, windows
from shelfcast.functions.numeric import array_literal
from shelfcast.operators.features import is_warmed_up, with_features
from shelfcast.operators.frames import (
    explode_cases,
    union_with_source,
    fill_missing_groups,
)
from shelfcast.operators.labels import labelled, placeholder_label
from shelfcast.operators.panel import (
    partition_for_series_windows,
    aggregate_daily_totals,
    drop_null_ids,
)
from shelfcast.operators.splits import split_by_date
from shelfcast.schema import (
    LOOKBACK_DAYS,
    MIN_HISTORY,
    SALES_SCHEMA,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
)
from shelfcast.sources.staging import stage

LATE_AFTER_DAYS = 2

# 2**15 HyperLogLog registers give a standard error of 0.6%.
SKETCH_BITS = 15

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def profile_feed_quality(loaded_sales: DataFrame, as_of: date) -> DataFrame:
    """Count duplicate, incomplete, out-of-range and late-arriving sales rows per store.

    Duplicates are grouped first, which distributes a large store's rows across all tasks.
    """
    is_late = datediff(to_date("loaded_at"), to_date("sale_date")) >= LATE_AFTER_DAYS
    distinct_sales = loaded_sales.groupBy(*SALES_SCHEMA).agg(
        count("*").alias("copies"), count_if(is_late).alias("late")
    )
    quality_checks = {
        "null_sku": isnull("sku_id"),
        "null_date": isnull("sale_date"),
        "null_units": isnull("units_sold"),
        "null_price": isnull("unit_price"),
        "null_promo": isnull("promo_flag"),
        "negative_units": col("units_sold") < 0,
        "future_rows": to_date("sale_date") > as_of,
    }
    row_count = col("copies")
    return distinct_sales.groupBy("store_id").agg(
        F.sum(row_count).alias("n_rows"),
        F.sum(row_count - 1).alias("repeated_rows"),
        *(
            F.sum(when(is_invalid, row_count).otherwise(0)).alias(name)
            for name, is_invalid in quality_checks.items()
        ),
        F.sum("late").alias("late_rows"),
    )


def compute_arrival_curve(loaded_sales: DataFrame) -> DataFrame:
    """Compute the row count and cumulative share loaded, per store and load delay in days.

    A row loaded before its sale date is attributed to clock skew and counts as on time.
    """
    days_late = greatest(datediff(to_date("loaded_at"), to_date("sale_date")), lit(0))
    delays = loaded_sales.groupBy("store_id", days_late.alias("days_late")).agg(
        count("*").alias("n_rows")
    )
    store_window = Window.partitionBy("store_id")
    n_rows = F.sum("n_rows")
    return delays.withColumn(
        "share_loaded",
        n_rows.over(store_window.orderBy("days_late")) / n_rows.over(store_window),
    )


def compute_stage_counts(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute row count, series count and date range for the raw sales, panel, features, train and holdout sets.

    Sales are scanned once. Each series-day is flagged with the stages it reaches, and all stages are counted together.
    """
    in_panel = coalesce(
        col("ds").between(as_of - timedelta(LOOKBACK_DAYS), as_of), lit(False)
    )
    daily = partition_for_series_windows(aggregate_daily_totals(sales)).withColumns(
        {"in_panel": in_panel, "units": when(in_panel, col("units"))}
    )
    flagged = with_features(daily).withColumn(
        "has_features", col("in_panel") & is_warmed_up()
    )
    daily = stage(
        flagged.select(*SERIES_DAY_KEYS, "units", "n_rows", "in_panel", "has_features"),
        "marked-days",
    )
    split = split_by_date(
        stage(
            labelled(daily.filter("has_features"), placeholder_label).select(
                *SERIES_DAY_KEYS
            ),
            "labels",
        )
    )

    downstream = {
        "daily": daily.filter("in_panel"),
        "features": daily.filter("has_features"),
    }
    downstream |= {"train": split.train, "holdout": split.holdout}
    stages = {
        "raw": daily,
        **{name: df.withColumn("n_rows", lit(1)) for name, df in downstream.items()},
    }
    combined = union_with_source(
        {name: df.select(*SERIES_DAY_KEYS, "n_rows") for name, df in stages.items()},
        "stage",
    )
    counts = combined.groupBy("stage").agg(
        F.sum("n_rows").alias("n_rows"),
        count_distinct(struct(*SERIES_KEYS)).alias("n_series"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
    )
    cutoff = when(col("stage").isin("train", "holdout"), split.cutoff).cast("date")
    return fill_missing_groups(
        counts, "stage", stages, ["n_rows", "n_series"]
    ).withColumn("cutoff", cutoff)


def series_coverage(observed: DataFrame) -> DataFrame:
    """Summarize each series' date range, gaps, zero-sales days and mean demand."""
    gap = zeroifnull(
        datediff("ds", lag("ds").over(windows.ordered_series_window())) - 1
    )
    daily = observed.withColumn("gap", gap)
    return daily.groupBy(*SERIES_KEYS).agg(
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        count("*").alias("n_days"),
        F.sum("gap").alias("missing_days"),
        F.max("gap").alias("longest_gap"),
        count_if(col("units") == 0).alias("zero_days"),
        avg("units").alias("mean_units"),
    )


def assortment_coverage(panel: DataFrame, min_history: int = MIN_HISTORY) -> DataFrame:
    """Count the series and units with enough history for the tree model and the baseline, per store and per product."""
    features = with_features(drop_null_ids(panel))
    series_stats = features.groupBy(*SERIES_KEYS).agg(
        count_if(is_warmed_up()).alias("feature_rows"), F.sum("units").alias("units")
    )
    grains = {
        "store": [col("store_id").alias("member_id")],
        "sku": [col("sku_id").alias("member_id")],
    }
    members = series_stats.select(
        explode_cases("grain", grains), "feature_rows", "units"
    )
    has_model = col("feature_rows") > 0
    has_baseline = col("feature_rows") >= min_history
    return members.groupBy("grain", "member_id").agg(
        count("*").alias("n_series"),
        count_if(has_model).alias("model_series"),
        count_if(has_baseline).alias("baseline_series"),
        zeroifnull(F.sum("units")).alias("units"),
        zeroifnull(F.sum(when(has_model, col("units")))).alias("model_units"),
        zeroifnull(F.sum(when(has_baseline, col("units")))).alias("baseline_units"),
    )


def estimate_active_series(sales: DataFrame) -> DataFrame:
    """Estimate distinct counts of stores, products and series with sales, per month and over ``all`` months.

    The overall row merges the monthly HyperLogLog sketches, so sales are read once and only sketches are shuffled.
    """
    keys_by_metric = {
        "n_stores": ["store_id"],
        "n_skus": ["sku_id"],
        "n_series": SERIES_KEYS,
    }
    positive_sales = drop_null_ids(sales).filter(col("units_sold") > 0)
    monthly = positive_sales.groupBy(
        calendar.month_start("sale_date").alias("month")
    ).agg(
        count("*").alias("n_rows"),
        *(
            hll_sketch_agg(xxhash64(*keys), SKETCH_BITS).alias(name)
            for name, keys in keys_by_metric.items()
        ),
    )
    periods = array(
        substring(col("month").cast("string"), 1, len("YYYY-MM")), lit("all")
    )
    default_total = sales.sparkSession.range(1).select(
        lit("all").alias("sales_month"), lit(0).alias("n_rows")
    )
    sketches = monthly.withColumn("sales_month", explode(periods)).unionByName(
        default_total, allowMissingColumns=True
    )
    return sketches.groupBy("sales_month").agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
            for name in keys_by_metric
        ),
    )


def estimate_percentiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate percentiles 1 to 99 per column in one pass using mergeable sketches. All-null columns are omitted."""
    probabilities = array_literal(
        [percentile / 100 for percentile in range(1, 100)], "double"
    )
    aggs_by_column = {
        name: [
            count(name).alias("n_values"),
            percentile_approx(
                col(name).cast("double"), probabilities, QUANTILE_ACCURACY
            ).alias("cuts"),
        ]
        for name in columns
    }
    quantiles = df.select(explode_cases("column_name", aggs_by_column)).select(
        "*", posexplode("cuts").alias("index", "cut_value")
    )
    return quantiles.select(
        "column_name", (col("index") + 1).alias("percentile"), "n_values", "cut_value"
    )

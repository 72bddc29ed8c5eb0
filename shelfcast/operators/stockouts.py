"""Stock-out detection: runs of zero sales in a series that usually sells, indicating censored demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, last, lead, lit, struct, when

from shelfcast.functions import windows
from shelfcast.operators.features import feature_table, moving_averages
from shelfcast.operators.panel import drop_null_ids
from shelfcast.schema import SERIES_KEYS, SERIES_DAY_KEYS

MIN_RUN_DAYS = 3
PRIOR_DAYS = 28
MIN_PRIOR_MEAN = 2.0


def with_stockouts(
    panel: DataFrame,
    min_days: int = MIN_RUN_DAYS,
    min_prior_mean: float = MIN_PRIOR_MEAN,
) -> DataFrame:
    """Drop rows with null ids and add ``in_stockout``, plus the run's ``start_ds`` and ``prior_mean`` on stock-out days.

    A run is a sequence of consecutive calendar days with exactly zero units; a missing day or null units ends it.
    Each run is evaluated on its first day and the result is forward-filled, which avoids joining back to daily rows.
    """
    window = windows.ordered_series_window()
    day = col("ds")
    is_zero = col("units").eqNullSafe(0)

    def is_zero_at(offset: int) -> Column:
        return (
            lead(when(is_zero, day), offset)
            .over(window)
            .eqNullSafe(date_add(day, offset))
        )

    meets_min_days = lit(True)
    for offset in range(1, min_days):
        meets_min_days &= is_zero_at(offset)
    prior_mean = windows.aggregate_over_days("avg(units)", -PRIOR_DAYS, -1)
    run_stats = struct(
        day.alias("start_ds"),
        prior_mean.alias("prior_mean"),
        meets_min_days.alias("long_enough"),
    )

    run = col("run")
    in_stockout = (
        is_zero & run.long_enough & (run.prior_mean >= min_prior_mean)
    ).eqNullSafe(True)
    return (
        drop_null_ids(panel)
        .withColumn("run", when(is_zero & ~is_zero_at(-1), run_stats))
        .withColumn(
            "run",
            last(run, ignorenulls=True).over(
                windows.rows(Window.unboundedPreceding, 0)
            ),
        )
        .select(
            *panel.columns,
            in_stockout.alias("in_stockout"),
            when(in_stockout, run.start_ds).alias("start_ds"),
            when(in_stockout, run.prior_mean).alias("prior_mean"),
        )
    )


def stockout_runs(panel: DataFrame) -> DataFrame:
    """Return one row per stock-out, with lost units estimated from the daily mean of the previous four weeks."""
    stockout_days = with_stockouts(panel).filter("in_stockout")
    runs = stockout_days.groupBy(*SERIES_KEYS, "start_ds").agg(
        F.max("ds").alias("end_ds"),
        count("*").cast("int").alias("n_days"),
        F.max("prior_mean").alias("prior_mean"),
    )
    return runs.withColumn("lost_units", col("prior_mean") * col("n_days"))


def build_stockout_masked_features(panel: DataFrame) -> DataFrame:
    """Return each feature row's moving averages alongside masked versions that treat stock-out days as null."""
    masked_averages = moving_averages(units=when(~col("in_stockout"), col("units")))
    renamed_averages = {
        name.replace("units", "masked"): mean for name, mean in masked_averages.items()
    }
    features = feature_table(with_stockouts(panel).withColumns(renamed_averages))
    return features.select(
        *SERIES_DAY_KEYS, "in_stockout", *masked_averages, *renamed_averages
    )

"""Chain-wide daily demand index, robust to series that start, end or have missing days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    get,
    inline,
    lit,
    struct,
    try_divide,
    unix_date,
    zeroifnull,
)

from shelfcast.functions.numeric import array_literal
from shelfcast.schema import SERIES_KEYS
from shelfcast.sources.staging import stage

ITERATIONS = 10


def _safe_divide(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else 0.0


def _lookup_index(day: Column, index: dict[int, float]) -> Column:
    """Look up the index value for an epoch day, using an array literal that covers the index's date range."""
    day_range = range(min(index, default=0), max(index, default=0) + 1)
    return get(
        array_literal([index.get(epoch_day, 0.0) for epoch_day in day_range], "double"),
        day - day_range.start,
    )


def demand_index(observed_df: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Fit ``units = series level * daily index`` by alternating updates, and normalize the index to a mean of 1.

    The index has one value per lookback day, so it is embedded in the query plan as a literal. The number of levels
    grows with the data, so they are never collected: each is computed from its series' array of days. An iteration
    is therefore a single scan that shuffles only daily totals. Rows with negative units (net returns) are excluded.
    """
    sales_df = observed_df.filter(col("units") >= 0).select(
        *SERIES_KEYS, unix_date("ds").alias("day"), "units"
    )
    grouped_df = sales_df.groupBy(*SERIES_KEYS).agg(
        F.sum("units").alias("total"),
        collect_list(struct("day", "units")).alias("sales"),
    )
    series_df = stage(
        grouped_df.select("total", "sales.day", "sales.units"), "series-days"
    )
    daily_df = (
        series_df.select(inline(arrays_zip("day", "units")))
        .groupBy("day")
        .agg(count("*").alias("n_series"), F.sum("units").alias("units"))
    )

    units_by_day = dict(daily_df.select("day", "units").collect())
    index = dict.fromkeys(units_by_day, 1.0)
    for _ in range(iterations):
        exposure = aggregate(
            "day", lit(0.0), lambda acc, day: acc + _lookup_index(day, index)
        )
        levels_df = series_df.select(
            "day", zeroifnull(try_divide("total", exposure)).alias("level")
        )
        daily_levels_df = (
            levels_df.select(explode("day").alias("day"), "level")
            .groupBy("day")
            .sum("level")
        )
        index = {
            day: _safe_divide(units_by_day[day], level)
            for day, level in daily_levels_df.collect()
        }

    mean = _safe_divide(sum(index.values()), len(index))
    normalized = _lookup_index(
        col("day"), {day: _safe_divide(value, mean) for day, value in index.items()}
    )
    return daily_df.select(
        date_from_unix_date("day").alias("ds"),
        "n_series",
        "units",
        normalized.alias("demand_index"),
    )

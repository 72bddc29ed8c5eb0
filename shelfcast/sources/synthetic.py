"""Generate a synthetic daily panel for running the jobs without real sales data."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bround,
    col,
    cos,
    date_add,
    floor,
    format_string,
    greatest,
    lit,
    log,
    shiftrightunsigned,
    sin,
    sqrt,
    xxhash64,
)

FIRST_DAY = date(2021, 1, 1)

# Synthetic demand parameters. Growth, seasonal amplitudes, lift and unit noise are fractions of a series' base demand.
BASE_DEMAND_RANGE = range(20, 120)
DAILY_GROWTH = 1 / 1500
WEEKLY_AMPLITUDE = 0.25
YEARLY_AMPLITUDE = 0.35
PROMO_PROBABILITY = 0.08
PROMO_LIFT = 0.6
UNITS_NOISE = 0.12
BASE_PRICE = 10.0
PRICE_NOISE = 0.4
PROMO_DISCOUNT = 0.15


def uniform(seed: int, salt: str, key: Column) -> Column:
    """Sample uniformly from (0, 1) by hashing ``key``. Unlike ``rand``, this is stable across repartitioning and retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), lit(salt), key), 12) + 0.5) / 2.0**52


def sample_normal(seed: int, salt: str, key: Column) -> Column:
    """Return a deterministic standard normal sample for ``key`` using the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform(seed, f"{salt} radius", key)))
    return radius * cos(math.tau * uniform(seed, f"{salt} angle", key))


def generate_synthetic_panel(
    spark: SparkSession,
    n_stores: int = 3,
    n_skus: int = 4,
    n_days: int = 540,
    seed: int = 42,
) -> DataFrame:
    """Generate one row per store, SKU and day, with trend, weekly and yearly seasonality, promotions and noise.

    Each row is derived from its row ID, so a panel of any size is generated without a shuffle.
    """
    row_id = col("id")
    series_id = floor(row_id / n_days)
    day_offset = (row_id % n_days).cast("int")
    base_demand = BASE_DEMAND_RANGE.start + floor(
        uniform(seed, "level", series_id) * len(BASE_DEMAND_RANGE)
    )
    promo_flag = (uniform(seed, "promo", row_id) < PROMO_PROBABILITY).cast("bigint")
    seasonality = WEEKLY_AMPLITUDE * sin(
        math.tau * day_offset / 7
    ) + YEARLY_AMPLITUDE * sin(math.tau * day_offset / 365)
    demand_factor = (
        1
        + DAILY_GROWTH * day_offset
        + seasonality
        + PROMO_LIFT * promo_flag
        + UNITS_NOISE * sample_normal(seed, "units", row_id)
    )
    list_price = (
        BASE_PRICE
        + base_demand / 2
        + PRICE_NOISE * sample_normal(seed, "price", row_id)
    )
    return spark.range(n_stores * n_skus * n_days).select(
        format_string("S%02d", floor(series_id / n_skus)).alias("store_id"),
        format_string("K%03d", series_id % n_skus).alias("sku_id"),
        date_add(lit(FIRST_DAY), day_offset).alias("ds"),
        bround(greatest(base_demand * demand_factor, lit(0.0))).alias("units"),
        bround(list_price * (1 - PROMO_DISCOUNT * promo_flag), 2).alias("avg_price"),
        promo_flag.alias("promo_touches"),
    )

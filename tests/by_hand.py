"""Small synthetic tables for tests with hand-computed expected values."""

import math
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from pathlib import Path
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast import schema
from shelfcast.queries.snapshot import AS_OF
from tests.support import make_model_row

SCHEMAS = {
    "pos_daily": schema.LOADED_SALES_SCHEMA,
    "past_forecasts": schema.FORECAST_RUNS_SCHEMA,
    "saved_models": schema.MODELS_SCHEMA,
    "predict_requests": schema.REQUEST_LOG_SCHEMA,
    "batch_requests": schema.REQUEST_LOG_SCHEMA,
    "us_holidays": schema.HOLIDAYS_SCHEMA,
}

# Days are indexed so that the last sales date, a Monday, is day 69. Days 5, 12, ... 68 are Sundays.
AS_OF_DAY_INDEX = 69


def date_for_day(day_index: int) -> date:
    return AS_OF + timedelta(day_index - AS_OF_DAY_INDEX)


def at(day_index: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime.combine(date_for_day(day_index), time(hour, minute))


def make_sale_row(
    day_index: int, units, store="S1", sku="K1", price=2.0, promo=0, hour=12, late=1
) -> tuple:
    return store, sku, at(day_index, hour), units, price, promo, at(day_index + late)


def make_forecast_run(
    start_day: int,
    yhat: float,
    issued: int,
    store="S1",
    sku="K1",
    days=7,
    bounds=(None, None),
) -> list[tuple]:
    """Build a baseline run with a constant forecast for ``days`` consecutive days."""
    return [
        (
            store,
            sku,
            date_for_day(start_day + day_offset),
            yhat,
            *bounds,
            at(issued, 23),
        )
        for day_offset in range(days)
    ]


def make_tree_stump(
    tree_id: int,
    feature: str,
    threshold: float,
    less_value: float,
    not_less_value: float,
    null_value: float,
) -> list[dict]:
    root = {
        "node": 0,
        "feature": feature,
        "threshold": threshold,
        "if_less": 1,
        "if_not_less": 2,
        "if_null": 3,
    }
    leaves = (
        {"node": node, "leaf": leaf}
        for node, leaf in enumerate((less_value, not_less_value, null_value), 1)
    )
    return [{"tree": tree_id, **node} for node in (root, *leaves)]


# Predicts 15 if the previous day's units are below 5, otherwise 301. A price below 1 lowers the prediction by 8.
TREES = make_tree_stump(0, "units_lag_1", 5, 4, 290, 90) + make_tree_stump(
    1, "avg_price", 1, -7, 1, 0
)
MODEL = make_model_row(20, 2, TREES, base=10.0)

# Three series over days 0 to 69: S1/K1 sells t units on day t, S1/K2 sells 2 and S2/K1 sells 0. Features are available
# from day 28. For S1/K1, the forward label is 7t + 28, with train days 28-34 and holdout days 35-62, and the
# placeholder label is 7t - 14, with train days 34-40 and holdout days 41-68.
THREE_SERIES_SALES = [
    row
    for t in range(70)
    for row in (
        make_sale_row(t, t),
        make_sale_row(t, 2, sku="K2"),
        make_sale_row(t, 0, store="S2"),
    )
]
FORWARD_TRAIN = range(28, 35)
FORWARD_HOLDOUT = range(35, 63)
PLACEHOLDER_HOLDOUT_DAYS = range(41, 69)


def scores(
    days: Iterable[int],
    rising_yhat: float = 301,
    flat_yhat: float = 15,
    offset: int = 28,
) -> list[tuple]:
    """Return (label, prediction) pairs for the three series on the given days."""
    return [
        pair
        for t in days
        for pair in ((7 * t + offset, rising_yhat), (14, flat_yhat), (0, flat_yhat))
    ]


def compute_error_metrics(pairs: list[tuple], *metric_names: str) -> tuple:
    """Compute the requested error metrics (all five by default) from (actual, forecast) pairs."""
    errors = [yhat - y for y, yhat in pairs]
    total_demand = sum(abs(y) for y, _ in pairs) or math.nan
    metrics = {
        "mae": fmean(map(abs, errors)),
        "rmse": math.hypot(*errors) / math.sqrt(len(errors)),
        "wmape": sum(map(abs, errors)) / total_demand,
        "mape": fmean(abs(yhat - y) / max(abs(y), 1) for y, yhat in pairs),
        "bias": sum(errors) / total_demand,
    }
    return tuple(metrics[name] for name in metric_names or metrics)


def tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all tables as Parquet. Omitted tables are empty, except ``saved_models``, which defaults to ``MODEL``."""
    for name, columns in SCHEMAS.items():
        records = [
            dict(zip(columns, row, strict=True))
            for row in ({"saved_models": [MODEL]} | rows).get(name, [])
        ]
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema.to_ddl(columns)))
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _approx_if_numeric(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
        if type(value) in (int, float)
        else value
    )


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that ``df`` has the expected rows in any order, with a numeric tolerance of 1e-9."""
    actual = [tuple(row) for row in df.collect()]
    assert len(actual) == len(expected), actual
    for row in expected:
        assert tuple(_approx_if_numeric(value) for value in row) in actual

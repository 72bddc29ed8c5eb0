"""Shared test helpers for building small inputs and comparing results."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, time, timedelta
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.trees import TreeModel, collect_models
from shelfcast.queries.catalog import QUERIES
from shelfcast.schema import (
    LOADED_SALES_SCHEMA,
    MODEL_NAME,
    MODELS_SCHEMA,
    PANEL_SCHEMA,
    Schema,
)
from shelfcast.sources.tables import create_summary_frame

FIRST_DAY = date(2025, 1, 1)

# DuckDB SQL by query name, loaded from each query's sibling ``_sql`` module where available.
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
    and (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def day(day_offset: int) -> date:
    return FIRST_DAY + timedelta(day_offset)


def timestamp_for_day(day_offset: int, hour: int = 0) -> datetime:
    return datetime.combine(day(day_offset), time(hour))


def frame(spark: SparkSession, schema: Schema, rows: Iterable[Sequence]) -> DataFrame:
    return create_summary_frame(
        spark, (dict(zip(schema, row, strict=True)) for row in rows), schema
    )


def series(
    spark: SparkSession,
    units: Sequence | dict,
    store: str | None = "S1",
    sku: str | None = "K1",
) -> DataFrame:
    """Build a single-series panel from consecutive daily units or a dict of units keyed by day offset."""
    daily_units = units.items() if isinstance(units, dict) else enumerate(units)
    return frame(
        spark,
        PANEL_SCHEMA,
        (
            (store, sku, day(day_offset), units_sold, 2.0, 0)
            for day_offset, units_sold in daily_units
        ),
    )


def make_sale(
    day_offset: int,
    units: float | None,
    price: float | None = 2.0,
    store="S1",
    sku="K1",
    loaded=None,
) -> tuple:
    """Build a raw sales row. The load date defaults to the day after the sale."""
    return (
        store,
        sku,
        timestamp_for_day(day_offset, 12),
        units,
        price,
        0,
        timestamp_for_day(day_offset + 1 if loaded is None else loaded),
    )


def sales(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, LOADED_SALES_SCHEMA, rows)


def make_model_row(
    model_id: int,
    version: int | None,
    nodes=None,
    name=MODEL_NAME,
    default=False,
    base=0.0,
) -> tuple:
    """Build a model table row. Without ``nodes``, the model always predicts ``base``."""
    nodes = nodes or [{"tree": 0, "node": 0, "leaf": 0.0}]
    return model_id, name, version, default, timestamp_for_day(0), "{}", base, nodes


def make_decision_stump(
    spark: SparkSession, feature: str = "units_lag_1", threshold: float = 5.0
) -> TreeModel:
    """Build a model that predicts 1 below the threshold, 2 at or above it, and 3 for null."""
    split = {
        "feature": feature,
        "threshold": threshold,
        "if_less": 1,
        "if_not_less": 2,
        "if_null": 3,
    }
    nodes = [
        {"tree": 0, "node": 0, **split},
        *({"tree": 0, "node": n, "leaf": float(n)} for n in (1, 2, 3)),
    ]
    return collect_models(frame(spark, MODELS_SCHEMA, [make_model_row(1, 1, nodes)]))[0]


def column(df: DataFrame, name: str, order_by: str = "ds") -> list:
    return [row[name] for row in df.orderBy(order_by).collect()]


def inject_failure_once(
    monkeypatch, target_class: type, method_name: str, should_fail: Callable[..., bool]
) -> None:
    """Simulate a job interruption by failing the first method call whose arguments satisfy ``should_fail``."""
    original = getattr(target_class, method_name)

    def fail_once(*args):
        if not should_fail(*args):
            return original(*args)
        monkeypatch.setattr(target_class, method_name, original)
        raise InterruptedError(method_name)

    monkeypatch.setattr(target_class, method_name, fail_once)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def _flatten_column(table: pa.Table, name: str) -> list[pa.Array]:
    values = table[name].combine_chunks()
    return (
        [values.value_lengths(), values.flatten()]
        if pa.types.is_list(values.type)
        else [values]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equality, ignoring row and column order. Doubles use a 1e-9 tolerance, and null is distinct from NaN."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(scalar_fields, key=lambda field: field.type == pa.float64())
    ]
    actual, expected = (
        table.take(pc.sort_indices(table, sort_keys)) for table in (actual, expected)
    )
    for name in actual.column_names:
        for actual_values, expected_values in zip(
            _flatten_column(actual, name), _flatten_column(expected, name), strict=True
        ):
            assert actual_values.type == expected_values.type, name
            assert actual_values.is_null().equals(expected_values.is_null()), name
            if actual_values.type == pa.float64():
                np.testing.assert_allclose(
                    actual_values.drop_null(),
                    expected_values.drop_null(),
                    rtol=1e-9,
                    atol=1e-9,
                    err_msg=name,
                )
            else:
                assert actual_values.equals(expected_values), name

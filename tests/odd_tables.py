"""Edge-case tables with nulls, duplicates, gaps, returns, constant series, near-identical IDs and bad timestamps."""

import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LAST_DAY = datetime(2025, 6, 30)
GROWING_TABLES = ["pos_daily", "past_forecasts", "predict_requests", "batch_requests"]

# Synthetic IDs that differ only in case, whitespace or Unicode normalization, or sort differently in UTF-8 and UTF-16.
STORES = ["S0000", "s0000", "S0000 ", "", None]
SKUS = ["K00001", "é", "é", "\U0001f600", "～", "", "a/b=c", None]


def generate_edge_case_sales(rng: random.Random):
    for store in STORES:
        for sku in SKUS:
            end_offset = rng.choice([0, 0, 0, 10, 200])
            is_sparse = rng.random() < 0.3
            quantities = rng.choice(
                [
                    [0],
                    [2.5],
                    [None],
                    [-1, 1],
                    [0, 0, 0, 40],
                    [*range(60), None, 0.25, -3, 1e6],
                ]
            )
            for days_ago in range(
                end_offset, end_offset + rng.choice([1, 28, 29, 45, 90, 90, 760])
            ):
                for _ in range(rng.choice([0, 0, 1] if is_sparse else [1, 1, 2])):
                    sold_at = LAST_DAY - timedelta(
                        days_ago, microseconds=-rng.choice([0, 86_399_999_999])
                    )
                    loaded_at = sold_at + timedelta(rng.choice([0, 1, 1, 1, 2, 30]))
                    price = rng.choice([0.0, 1.5, 7.25, None])
                    promo = rng.choice([0, 0, 0, 1, 2, -1, None])
                    yield store, sku, sold_at, rng.choice(
                        quantities
                    ), price, promo, loaded_at
    for sold_at in (
        None,
        datetime(1, 1, 1),
        datetime(9999, 12, 31),
        LAST_DAY + timedelta(1),
    ):
        yield "S0000", "K00001", sold_at, 5.0, 1.0, 0, LAST_DAY


def generate_edge_case_forecasts(rng: random.Random):
    for store in STORES[:-1]:
        for sku in SKUS[:-1]:
            for days_ago in rng.sample(range(40), 6):
                issued_at = LAST_DAY - timedelta(days_ago, hours=1)
                lower_bound = rng.choice([None, 0.0, 2.5])
                for horizon in rng.choice(
                    [
                        range(1, 8),
                        range(1, 8),
                        range(-300, -293),
                        range(1, 15, 2),
                        range(8),
                    ]
                ):
                    row = (
                        store,
                        sku,
                        (issued_at + timedelta(horizon)).date(),
                        rng.randint(-4, 40) / 4,
                        lower_bound,
                        2.5,
                        issued_at,
                    )
                    yield from [row] * rng.choice([1, 1, 3])


def copy_tables(
    source_dir: str, target_dir: Path, row_overrides: dict[str, list[tuple]]
) -> str:
    """Copy the project's tables, replacing the rows of those listed in ``row_overrides``."""
    for table in (*GROWING_TABLES, "saved_models", "us_holidays"):
        path = f"{source_dir}/{table}.parquet"
        if table in row_overrides:
            schema = pq.read_schema(path)
            records = [
                dict(zip(schema.names, row, strict=True))
                for row in row_overrides[table]
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), target_dir / f"{table}.parquet"
            )
        else:
            shutil.copy(path, target_dir)
    return str(target_dir)

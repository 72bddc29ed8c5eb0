"""Check that every deterministic query matches its DuckDB reference SQL on typical, edge-case and empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.queries.catalog import QUERIES
from tests.odd_tables import (
    GROWING_TABLES,
    copy_tables,
    generate_edge_case_forecasts,
    generate_edge_case_sales,
)
from tests.support import SQL_STATEMENTS, assert_same_rows, run_sql


@pytest.fixture(scope="module")
def datasets(tiny, tmp_path_factory) -> dict[str, str]:
    rng = random.Random(3)
    variants = {
        "odd": {
            "pos_daily": list(generate_edge_case_sales(rng)),
            "past_forecasts": list(generate_edge_case_forecasts(rng)),
        },
        "empty": dict.fromkeys(GROWING_TABLES, []),
    }
    variant_dirs = {
        variant: copy_tables(tiny, tmp_path_factory.mktemp(variant), rows_by_table)
        for variant, rows_by_table in variants.items()
    }
    return {"usual": tiny, **variant_dirs}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, datasets, subtests, name):
    # Query planning dominates runtime on tables this small, so the three runs parallelize well.
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda data_dir: QUERIES[name](spark, data_dir).toArrow(), datasets.values()
        )
    for (variant, data_dir), result in zip(datasets.items(), results):
        with subtests.test(tables=variant):
            assert_same_rows(result, run_sql(data_dir, SQL_STATEMENTS[name]))

import numpy as np
import pytest

from shelfcast.operators import patterns, profiling, stockouts
from shelfcast.operators.demand_index import demand_index
from shelfcast.queries import evaluation, exploration
from shelfcast.queries.snapshot_sql import (
    FORWARD_FRAMES,
    HAS_IDS,
    PLACEHOLDER_FRAMES,
    build_scoring_sql,
)
from shelfcast.schema import LABEL, MODEL_FEATURES
from tests.support import column, day, run_sql, sales, series


@pytest.mark.parametrize(
    ("units", "runs"),
    [
        pytest.param([4, 2, 0, 0, 0, 5], [(2, 4, 9.0)], id="three days"),
        pytest.param([4, 0, 0, 5], [], id="too short"),
        pytest.param([1, 2, 0, 0, 0], [], id="slow mover"),
        pytest.param([0, 0, 0, 9], [], id="no earlier sales"),
        pytest.param([9, 0, 0, None, 0, 0], [], id="cut by unknown units"),
        pytest.param(
            {0: 12, 1: 0, 2: 0, 3: 0, 5: 0, 6: 0, 7: 0},
            [(1, 3, 36.0), (5, 7, 9.0)],
            id="cut by a gap",
        ),
        pytest.param({0: 9, 29: 0, 30: 0, 31: 0}, [], id="earlier sales too long ago"),
    ],
)
def test_stockout_runs(spark, units, runs):
    stockouts_df = stockouts.stockout_runs(series(spark, units)).select(
        "start_ds", "end_ds", "lost_units"
    )
    assert sorted(stockouts_df.collect()) == [
        (day(start), day(end), lost_units) for start, end, lost_units in runs
    ]


def test_autocorrelation_is_null_when_either_input_has_zero_variance(spark):
    acf_df = patterns.autocorrelation(
        series(spark, [0.1, 0.1, 0.1, 0.7, 0.2]), max_lag=4
    )
    assert column(acf_df, "n_pairs", "lag_rows") == [4, 3, 2, 1]
    expected = np.corrcoef([0.1, 0.1, 0.1, 0.7], [0.1, 0.1, 0.7, 0.2])[0, 1]
    assert column(acf_df, "autocorrelation", "lag_rows") == [
        pytest.approx(expected),
        None,
        None,
        None,
    ]


def test_demand_index_is_unaffected_by_late_starting_high_volume_series(spark):
    pattern = [0.5, 1.0, 1.5, 1.0, 0.5, 1.5]
    low_volume_df = series(spark, [10 * factor for factor in pattern])
    late_start_df = series(
        spark,
        {day_offset: 1000 * pattern[day_offset] for day_offset in (2, 3, 4, 5)},
        store="S2",
    )
    assert column(
        demand_index(low_volume_df.union(late_start_df)), "demand_index"
    ) == pytest.approx(pattern, rel=1e-3)


def test_approx_series_counts_are_within_five_percent(spark, small):
    exact_counts_sql = f"""
        SELECT coalesce(month, 'all') AS month, count(*) AS n_rows, count(DISTINCT store_id) AS n_stores,
               count(DISTINCT sku_id) AS n_skus, count(DISTINCT (store_id, sku_id)) AS n_series
        FROM (SELECT *, strftime(sale_date, '%Y-%m') AS month FROM pos_daily)
        WHERE {HAS_IDS} AND units_sold > 0 AND month BETWEEN '2023-07' AND '2025-06' GROUP BY ROLLUP (month)"""
    expected = {
        row.pop("month"): list(row.values())
        for row in run_sql(small, exact_counts_sql).to_pylist()
    }
    estimates = {
        month: counts
        for month, *counts in exploration.approx_series_counts(spark, small).collect()
    }
    assert estimates.keys() == expected.keys()
    for month, (n_rows, *distinct_counts) in expected.items():
        assert estimates[month] == [
            n_rows,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        ]


def test_estimate_active_series_returns_grand_total_for_empty_input(spark):
    assert profiling.estimate_active_series(sales(spark, [])).collect() == [
        ("all", 0, 0, 0, 0)
    ]


def assert_is_quantile(
    values: np.ndarray, estimate: float, probability: float, rank_error: float
) -> None:
    tolerance = 1e-9 * max(abs(estimate), 1)
    assert np.abs(values - estimate).min() <= tolerance
    assert (values < estimate - tolerance).mean() <= probability + rank_error
    assert (values <= estimate + tolerance).mean() >= probability - rank_error


def test_feature_quantiles_are_within_rank_error(spark, small):
    train_table = run_sql(small, f"FROM ({PLACEHOLDER_FRAMES}) WHERE split = 'train'")
    profile = exploration.approx_feature_quantiles(spark, small).toPandas()
    assert set(profile.column_name) == {*MODEL_FEATURES, LABEL}
    for name, quantiles in profile.sort_values("percentile").groupby("column_name"):
        values = train_table[name].drop_null().to_numpy()
        assert list(quantiles.percentile) == list(range(1, 100))
        assert set(quantiles.n_values) == {len(values)}
        assert quantiles.cut_value.is_monotonic_increasing
        for percentile, estimate in zip(quantiles.percentile, quantiles.cut_value):
            assert_is_quantile(values, estimate, percentile / 100, 0.002)


def test_error_quantiles_are_within_rank_error(spark, tiny):
    errors = run_sql(
        tiny,
        f"SELECT store_id, abs(yhat - {LABEL}) AS error FROM ({build_scoring_sql(FORWARD_FRAMES)})",
    ).to_pandas()
    store_quantiles = evaluation.approx_error_quantiles(spark, tiny).collect()
    assert {
        row.store_id: row.n_rows for row in store_quantiles
    } == errors.store_id.value_counts().to_dict()
    for row in store_quantiles:
        for estimate, probability in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            assert_is_quantile(
                errors.error[errors.store_id == row.store_id].to_numpy(),
                estimate,
                probability,
                0.005,
            )

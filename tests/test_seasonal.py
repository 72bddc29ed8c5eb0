import math
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, dayofweek, rand

from shelfcast.models import seasonal
from shelfcast.queries import baseline
from shelfcast.queries.snapshot_sql import FEATURES, HAS_IDS
from shelfcast.schema import HOLIDAYS_SCHEMA, SERIES_KEYS
from tests.support import assert_same_rows, column, day, frame, run_sql, series

WEEKLY_PATTERN = [0, 0, 100, -20, 5, 0, 40]


@pytest.mark.parametrize("n_weeks", [26, 100])
def test_forecast_extends_weekly_pattern_with_nonzero_interval_width(spark, n_weeks):
    forecast_rows = (
        seasonal.forecast(series(spark, WEEKLY_PATTERN * n_weeks))
        .orderBy("ds")
        .collect()
    )
    assert [row.ds for row in forecast_rows] == [
        day(7 * n_weeks + offset) for offset in range(7)
    ]
    assert [row.yhat for row in forecast_rows] == pytest.approx(WEEKLY_PATTERN, abs=1)
    assert all(row.yhat_lower < row.yhat < row.yhat_upper for row in forecast_rows)


def test_recovers_synthetic_effects_despite_missing_days(spark):
    holiday_indices = [100, 465, 732]
    holidays_df = frame(
        spark,
        HOLIDAYS_SCHEMA,
        [(day(day_index), "Fair") for day_index in holiday_indices],
    )

    def simulate_demand(day_index: int) -> float:
        return (
            200
            + day_index / 10
            + WEEKLY_PATTERN[day_index % 7]
            + 30 * math.sin(day_index / 365.25 * math.tau)
            + 80 * (day_index in holiday_indices)
        )

    history_df = series(
        spark,
        {
            day_index: simulate_demand(day_index)
            for day_index in range(730)
            if day_index % 11 != 5
        },
    )
    forecast_df = seasonal.forecast(history_df, holidays=holidays_df)
    assert column(forecast_df, "yhat") == pytest.approx(
        [simulate_demand(day_index) for day_index in range(730, 737)], rel=0.03
    )


def test_forecasts_only_series_with_sufficient_history_and_finite_fit(spark):
    histories = {
        "enough": [1] * 180,
        "short": [1] * 179,
        "two values": [None] * 178 + [1, 2],
        "one value": [None] * 179 + [1],
        "failing fit": [1] * 179 + [math.inf],
        None: [1] * 180,
    }
    panel_df = series(spark, [])
    for sku, units in histories.items():
        panel_df = panel_df.union(series(spark, units, sku=sku))
    assert dict(
        seasonal.forecast(panel_df, horizon=3).groupBy("sku_id").count().collect()
    ) == {
        "enough": 3,
        "two values": 3,
    }


@pytest.mark.filterwarnings("ignore:invalid value")
def test_failed_fit_logs_series_key(caplog):
    history = [
        {"ds": day(day_index), "units": units}
        for day_index, units in enumerate([1, 2, math.inf])
    ]
    result = seasonal.fit_batch(
        *map(pa.array, (["S7"], ["K9"], [history], [[day(3)]])), calendar={}
    )
    assert result.to_pylist() == [None]
    assert "skipping store S7, product K9" in caplog.text


def test_fit_is_independent_of_row_order_other_series_and_future_sales(spark):
    units = np.random.default_rng(1).poisson(20, 220).tolist()
    original_df = series(spark, units)
    perturbed_df = (
        series(spark, units[:200] + [999] * 20)
        .union(series(spark, WEEKLY_PATTERN * 40, sku="K2"))
        .orderBy(rand(1))
    )
    backtests = (
        seasonal.predict_observed_days(panel_df, day(199))
        .where("sku_id = 'K1'")
        .drop("units")
        for panel_df in (original_df, perturbed_df)
    )
    assert_same_rows(*backtests)


ELIGIBLE_SERIES_SQL = f"""
    SELECT store_id, sku_id, max(ds) AS last_ds, count(*) AS n_rows,
           list_avg(list(units ORDER BY ds DESC)[:28]) AS recent
    FROM ({FEATURES}) WHERE {HAS_IDS} GROUP BY ALL HAVING count(*) >= 180 AND count(units) >= 2"""


@pytest.mark.parametrize(
    "query", [baseline.series_forecast, baseline.series_forecast_holidays_intervals]
)
def test_forecasts_start_after_series_end_and_are_close_to_recent_sales(
    spark, small, query
):
    forecast_df = query(spark, small)
    expected_dates_sql = f"SELECT store_id, sku_id, last_ds + unnest(range(1, 8))::INT AS ds FROM ({ELIGIBLE_SERIES_SQL})"
    assert_same_rows(
        forecast_df.select(*SERIES_KEYS, "ds"), run_sql(small, expected_dates_sql)
    )
    high_volume_pdf = run_sql(
        small, f"FROM ({ELIGIBLE_SERIES_SQL}) WHERE recent >= 5"
    ).to_pandas()
    means_pdf = high_volume_pdf.merge(
        forecast_df.groupBy(*SERIES_KEYS).agg(avg("yhat").alias("yhat")).toPandas()
    )
    assert ((means_pdf.yhat / means_pdf.recent - 1).abs() <= 0.4).mean() >= 0.75


def test_forecast_includes_independence_day_lift(spark, small):
    daily_totals = dict(
        baseline.series_forecast_holidays_intervals(spark, small)
        .groupBy("ds")
        .sum("yhat")
        .collect()
    )
    assert daily_totals[date(2025, 7, 4)] >= 1.3 * daily_totals[date(2025, 7, 3)]


def test_backtest_meets_accuracy_and_interval_coverage_thresholds(spark, small):
    holdout_sql = f"""
        SELECT store_id, sku_id, ds, units
        FROM (SELECT *, ds > max(ds) OVER () - 28 AS late FROM ({FEATURES}) WHERE {HAS_IDS} AND units IS NOT NULL)
        QUALIFY late AND count(*) FILTER (NOT late) OVER (PARTITION BY store_id, sku_id) >= 180"""
    backtest = baseline.baseline_holdout_backtest(spark, small).toArrow()
    assert_same_rows(
        backtest.select([*SERIES_KEYS, "ds", "units"]), run_sql(small, holdout_sql)
    )
    backtest_pdf = backtest.to_pandas()
    assert (
        backtest_pdf.yhat - backtest_pdf.units
    ).abs().sum() <= backtest_pdf.units.abs().sum() / 2
    assert (
        0.65
        <= backtest_pdf.units.between(
            backtest_pdf.yhat_lower, backtest_pdf.yhat_upper
        ).mean()
        <= 0.92
    )


def test_components_sum_to_prediction_and_explain_variance(spark, small):
    components_pdf = (
        baseline.baseline_components(spark, small)
        .withColumn("dow", dayofweek("ds"))
        .toArrow()
        .to_pandas()
    )
    daily_pdf = components_pdf.merge(
        run_sql(small, "FROM us_holidays").to_pandas(), how="left"
    )
    assert len(daily_pdf) == sum(
        run_sql(small, ELIGIBLE_SERIES_SQL)["n_rows"].to_pylist()
    )
    np.testing.assert_allclose(
        daily_pdf[seasonal.COMPONENTS].sum(axis=1), daily_pdf.yhat, atol=1e-6
    )
    assert (daily_pdf.holiday_effect[daily_pdf.holiday.isna()] == 0).all()
    assert (
        daily_pdf.groupby([*SERIES_KEYS, "holiday"]).holiday_effect.agg(np.ptp).max()
        < 1e-6
    )

    weekday_effects = daily_pdf.groupby([*SERIES_KEYS, "dow"]).weekly
    assert weekday_effects.agg(np.ptp).max() < 1e-6
    assert weekday_effects.mean().unstack().dropna().sum(axis=1).abs().max() < 1e-6
    assert (
        daily_pdf.weekly[daily_pdf.dow == 7].sum()
        > daily_pdf.weekly[daily_pdf.dow == 3].sum()
    )

    errors_by_series = daily_pdf.assign(
        squared=(daily_pdf.yhat - daily_pdf.units) ** 2
    ).groupby(SERIES_KEYS)
    variance = errors_by_series.units.var(ddof=0)
    assert (errors_by_series.squared.mean() < variance)[variance > 0].all()

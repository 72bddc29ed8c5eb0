from datetime import timedelta
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, crc32, expr

from shelfcast.functions import metrics
from shelfcast.operators import intervals, outlook
from shelfcast.queries import monitoring, serving
from shelfcast.queries.serving_sql import NEXT_WEEK_DEMAND
from shelfcast.queries.snapshot import AS_OF, Snapshot
from shelfcast.schema import LABEL, SERIES_KEYS
from shelfcast.sources.staging import stage
from tests.by_hand import assert_rows
from tests.support import (
    assert_same_rows,
    column,
    day,
    frame,
    run_sql,
    series,
    make_decision_stump,
)

SCORES_SCHEMA = {"yhat": "double", LABEL: "double"}


def test_recursive_forecast_uses_previous_week_prediction(spark):
    forecast_df = outlook.forecast_weeks_recursively(
        series(spark, [9] * 29).union(series(spark, [9] * 28, sku="K2")),
        make_decision_stump(spark),
    )
    assert column(forecast_df, "origin_ds", "week_no") == [
        day(28),
        day(35),
        day(42),
        day(49),
    ]
    assert column(forecast_df, "yhat", "week_no") == [2, 1, 1, 1]


def test_cold_start_shrinks_toward_sku_prior_scaled_by_store_size(spark):
    # S2 sells 3 units of K2 against a mean of 2, so its prior for K1 is 15.
    # A SKU sold nowhere else gets no prior, and a series with no sales gets no forecast.
    histories = {
        ("S1", "K1"): [10] * 40,
        ("S1", "K2"): [1] * 40,
        ("S2", "K2"): [3] * 40,
        ("S2", "K1"): {38: 25, 39: 25},
        ("S2", "alone"): {39: 4},
        ("S3", "K1"): [3] * 5,
        ("S4", "K1"): {39: 0},
    }
    panel_df = reduce(
        DataFrame.union,
        (series(spark, units, *key) for key, units in histories.items()),
    )
    variance_ratio = 0.5 / 50 + 0.05 / 2
    expected = [
        (
            "S2",
            "K1",
            2,
            50,
            15,
            7 * 25 * 0.6 ** (variance_ratio / (1 + variance_ratio)),
        ),
        ("S2", "alone", 1, 4, None, 28),
    ]
    assert_rows(outlook.forecast_cold_start(panel_df, day(39)), expected)


@pytest.mark.parametrize("n_days", [1, 3])
def test_cold_start_outperforms_series_and_sku_means_on_truncated_history(
    spark, small, n_days
):
    panel_df = stage(Snapshot(spark, small).panel(90), "panel")
    origin = AS_OF - timedelta(7)
    is_excluded = (crc32(concat(*SERIES_KEYS)) % 2 == 0) & (
        col("ds") <= origin - timedelta(n_days)
    )
    history_df = panel_df.where((col("ds") <= origin) & ~is_excluded)
    weekly_actuals = panel_df.where(col("ds") > origin).groupBy(*SERIES_KEYS)
    weekly_actuals = weekly_actuals.agg(
        F.sum("units").alias("y"), count("units").alias("n")
    )
    sku_means_df = (
        history_df.where(col("ds") > origin - timedelta(28))
        .groupBy("sku_id")
        .agg(avg("units").alias("mean"))
    )
    eval_df = (
        outlook.forecast_cold_start(history_df, origin)
        .join(weekly_actuals.where("n = 7"), SERIES_KEYS)
        .join(sku_means_df, "sku_id")
    )
    wmape_exprs = (
        metrics.wmape(col("y"), expr(yhat))
        for yhat in ("yhat", "7 * units / n_days", "7 * mean")
    )
    n_series, blended_wmape, series_wmape, sku_wmape = eval_df.agg(
        count("*"), *wmape_exprs
    ).first()
    assert n_series > 40 and blended_wmape < min(series_wmape, sku_wmape)


def test_reconciled_forecasts_are_coherent_and_close_to_recent_sales(spark, small):
    forecast_pdf = serving.reconciled_forecast(spark, small).toPandas()
    by_grain = dict(list(forecast_pdf.groupby("grain")))
    assert forecast_pdf.groupby("grain").yhat.sum().to_numpy() == pytest.approx(
        by_grain["chain"].base_yhat.item()
    )
    assert by_grain["store"].yhat.to_numpy() == pytest.approx(
        by_grain["store"].base_yhat.to_numpy(), rel=0.01
    )
    recent_pdf = (
        Snapshot(spark, small)
        .panel(27)
        .toPandas()
        .merge(by_grain["series"], on=SERIES_KEYS)
    )
    assert by_grain["chain"].base_yhat.item() == pytest.approx(
        recent_pdf.units.sum() / 4, rel=0.25
    )
    for grain, key in {"store": "store_id", "sku": "sku_id"}.items():
        ratios = by_grain[grain].set_index(key).base_yhat / (
            recent_pdf.groupby(key).units.sum() / 4
        )
        assert ratios.between(0.75, 1.25).mean() > 0.8


def test_intervals_use_per_band_errors_with_global_fallback(spark):
    holdout_df = frame(
        spark, SCORES_SCHEMA, [(10, 5), (10, 15), (1000, 900), (1000, 1100)] * 30
    )
    forecast_df = frame(spark, {"yhat": "double"}, [(12,), (100,), (600,)])
    intervals_df = intervals.with_intervals(forecast_df, holdout_df)
    assert column(intervals_df, "yhat_lower", "yhat") == pytest.approx([6, 50, 540])
    assert column(intervals_df, "yhat_upper", "yhat") == pytest.approx([18, 150, 660])
    assert (
        column(
            intervals.with_intervals(forecast_df, holdout_df.limit(0)),
            "yhat_upper",
            "yhat",
        )
        == [None] * 3
    )


def test_intervals_maintain_coverage_after_calibration_period(spark, small):
    backtest_pdf = (
        monitoring.interval_coverage_backtest(spark, small)
        .toPandas()
        .sort_values("yhat", ignore_index=True)
    )
    terciles = backtest_pdf.assign(
        width=backtest_pdf.yhat_upper - backtest_pdf.yhat_lower
    ).groupby(3 * backtest_pdf.index // len(backtest_pdf))
    assert len(backtest_pdf) >= 2000 and backtest_pdf.covered.mean() == pytest.approx(
        0.8, abs=0.07
    )
    assert terciles.covered.mean().between(0.65, 0.93).all()
    assert terciles.width.mean()[2] >= 2 * terciles.width.mean()[0]


def test_interval_query_adds_bounds_to_replenishment_forecast(spark, tiny):
    forecast_df = serving.next_week_intervals(spark, tiny).where(
        "yhat_lower < yhat_upper"
    )
    assert_same_rows(
        forecast_df.drop("yhat_lower", "yhat_upper"), run_sql(tiny, NEXT_WEEK_DEMAND)
    )

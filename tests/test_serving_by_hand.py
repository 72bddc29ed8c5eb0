"""Check replenishment forecasts against hand-computed values, using simple series and two decision stumps."""

import json

import pyarrow.parquet as pq
import pytest

from shelfcast.operators.reconciliation import direct_forecasts, reconcile
from shelfcast.plans.weekly_forecast import WeeklyForecast
from shelfcast.queries import monitoring, serving
from shelfcast.queries.snapshot import Snapshot
from shelfcast.schema import MODEL_FEATURES, SERIES_DAY_SCHEMA
from tests.by_hand import (
    THREE_SERIES_SALES,
    AS_OF_DAY_INDEX,
    TREES,
    assert_rows,
    at,
    date_for_day,
    make_forecast_run,
    make_sale_row,
    tables,
)
from tests.support import frame, make_model_row


def test_best_model_forecast(spark, tmp_path):
    # Every series sells 14 units per week, and the tree model predicts 15.
    series_lengths = {"better": 210, "tied": 210, "untried": 210, "too short": 70}
    sales = [
        make_sale_row(AS_OF_DAY_INDEX - t, 2, sku=sku)
        for sku, length in series_lengths.items()
        for t in range(length)
    ]
    runs = (
        make_forecast_run(41, 2, 40, sku="better")
        + make_forecast_run(42, 2.1, 41, sku="better")
        + make_forecast_run(41, 2, 40, sku="too short")
    )
    runs += make_forecast_run(41, (13 + 1e-8) / 7, 40, sku="tied")
    expected = [
        ("better", 2, 1, 0.35, "baseline", 14),
        ("tied", 1, 1, 1 - 1e-8, "boosted", 15),
        ("untried", 0, None, None, "boosted", 15),
        ("too short", 1, 1, 0, "boosted", 15),
    ]
    forecast = serving.best_model_forecast(
        spark, tables(tmp_path, pos_daily=sales, past_forecasts=runs)
    )
    assert_rows(forecast.drop("store_id", "ds"), expected)


def test_forecast_feature_contributions(spark, tmp_path):
    # The first tree averages (290 + 4 + 4) / 3 over the training rows. No training row has a price below 1, so the
    # value of the promotion split on that branch falls back to the mean of its leaves, -5.
    promo_split = TREES[4] | {
        "node": 1,
        "feature": "promo_touches",
        "if_less": 4,
        "if_not_less": 5,
    }
    nodes = [
        *TREES[:5],
        promo_split,
        *TREES[6:],
        {"tree": 1, "node": 4, "leaf": -7},
        {"tree": 1, "node": 5, "leaf": -3},
    ]
    sales = [
        *THREE_SERIES_SALES[:-1],
        make_sale_row(AS_OF_DAY_INDEX, 0, store="S2", price=0.5),
    ]
    data_dir = tables(
        tmp_path, pos_daily=sales, saved_models=[make_model_row(1, 1, nodes, base=10.0)]
    )
    contributions_by_series = {
        ("S1", "K1", 301): {"units_lag_1": 290 - 298 / 3},
        ("S1", "K2", 15): {"units_lag_1": 4 - 298 / 3},
        ("S2", "K1", 7): {
            "units_lag_1": 4 - 298 / 3,
            "avg_price": -6,
            "promo_touches": -2,
        },
    }
    expected = [
        (
            store,
            sku,
            date_for_day(AS_OF_DAY_INDEX),
            feature,
            contributions.get(feature, 0),
            10 + 298 / 3 + 1,
            yhat,
        )
        for (store, sku, yhat), contributions in contributions_by_series.items()
        for feature in MODEL_FEATURES
    ]
    assert_rows(serving.forecast_feature_contributions(spark, data_dir), expected)


def test_interval_coverage_backtest(spark, tmp_path):
    # The cutoff is day 34, and all labels complete by then are 15. The spike on day 35 must not widen the interval.
    sales = [
        make_sale_row(t, 4 if 35 <= t <= 36 else 3 if t % 7 == 0 else 2)
        for t in range(-40, 70)
    ]
    backtest_df = monitoring.interval_coverage_backtest(
        spark, tables(tmp_path, pos_daily=sales), output_dir=str(tmp_path)
    )
    expected = [
        ("S1", "K1", date_for_day(t), 17 if t == 35 else 15, 15, 15, 15, t > 35)
        for t in range(35, 63)
    ]
    assert_rows(backtest_df, expected)
    coverage = json.loads((tmp_path / "interval_coverage.json").read_text())
    assert coverage == pytest.approx(
        {"overall": 27 / 28, str(date_for_day(33)): 4 / 5}
        | {str(date_for_day(t)): 1 for t in (40, 47, 54, 61)}
    )


def test_direct_forecasts_weight_recent_weeks_and_treat_missing_days_as_zero(spark):
    rows = [
        ("S1", "K1", date_for_day(AS_OF_DAY_INDEX - 6), 70.0),
        ("S1", "K1", date_for_day(AS_OF_DAY_INDEX - 8), 20.0),
        ("S2", "K1", date_for_day(AS_OF_DAY_INDEX), -1.0),
    ]
    forecasts = direct_forecasts(
        frame(spark, {**SERIES_DAY_SCHEMA, "units": "double"}, rows),
        date_for_day(AS_OF_DAY_INDEX),
    )
    combined_forecast = 7 * (69 + 0.6 * 20) / (7 + 0.6 * 2)
    expected = [("store", "S1", None, 70), ("store", "S2", None, 0)]
    expected += [
        ("sku", None, "K1", combined_forecast),
        ("chain", None, None, combined_forecast),
    ]
    assert_rows(forecasts, expected)


def test_reconciliation_round_scales_to_sku_then_store_totals(spark):
    # Values are (daily units, model forecast). The target totals are 28 and 14 for the SKUs and 21 for each store.
    series = {
        ("S1", "K1"): (1, 6),
        ("S1", "K2"): (2, 5),
        ("S2", "K1"): (3, 2),
        ("S2", "K2"): (0, -4),
    }
    panel_rows = [
        (*key, date_for_day(t), units)
        for key, (units, _) in series.items()
        for t in range(63, 70)
    ]
    panel = frame(
        spark,
        {**SERIES_DAY_SCHEMA, "units": "double"},
        [*panel_rows, ("S1", "old", date_for_day(62), 500)],
    )
    forecast_rows = [
        (*key, date_for_day(63), yhat) for key, (_, yhat) in series.items()
    ]
    forecast = frame(
        spark,
        {**SERIES_DAY_SCHEMA, "yhat": "double"},
        [*forecast_rows, ("S1", "old", date_for_day(62), 9)],
    )
    expected = [
        ("series", "S1", "K1", 6, 21 * 21 / 35),
        ("series", "S1", "K2", 5, 14 * 21 / 35),
        ("series", "S2", "K1", 2, 21),
        ("series", "S2", "K2", 0, 0),
        *(("store", store, None, 21, 21) for store in ("S1", "S2")),
        ("sku", None, "K1", 28, 33.6),
        ("sku", None, "K2", 14, 8.4),
        ("chain", None, None, 42, 42),
    ]
    assert_rows(
        reconcile(forecast, panel, date_for_day(AS_OF_DAY_INDEX), rounds=1), expected
    )
    assert (
        reconcile(forecast.limit(0), panel, date_for_day(AS_OF_DAY_INDEX)).collect()
        == []
    )


def test_weekly_run_overwrites_only_its_own_forecasts(spark, tmp_path):
    # The day 61 sale arrives after the first run and raises the lag feature of that run's latest row to 5.
    snapshot = Snapshot(
        spark,
        tables(
            tmp_path,
            pos_daily=[make_sale_row(t, 2) for t in range(70)]
            + [make_sale_row(61, 3, late=3)],
        ),
    )
    job = WeeklyForecast(spark, str(tmp_path / "weekly"), snapshot.latest_model())
    for as_of_day in (62, 62, 69):
        job.run(snapshot.sales_path, date_for_day(as_of_day), at(as_of_day + 1, 7))
    first_run_row = (date_for_day(62), "S1", "K1", date_for_day(62), 35, 15)
    assert_rows(
        job.revisions(),
        [
            (*first_run_row, 301),
            (date_for_day(69), "S1", "K1", date_for_day(69), 42, 15, 15),
        ],
    )

    tables(tmp_path, pos_daily=[make_sale_row(t, 9) for t in range(40, 70)])
    job.run(snapshot.sales_path, date_for_day(69), at(70, 7))
    pq.write_table(
        pq.read_table(snapshot.sales_path).drop_columns("units_sold"),
        snapshot.sales_path,
    )
    with pytest.raises(ValueError, match="units_sold"):
        job.run(snapshot.sales_path, date_for_day(69), at(70, 7))
    assert_rows(
        job.revisions(),
        [
            (*first_run_row, None),
            (date_for_day(69), "S1", "K1", date_for_day(69), 2, 301, 301),
        ],
    )

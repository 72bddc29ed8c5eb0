"""Check each evaluation query against hand-computed results for three simple series and a two-stump model."""

import math
from statistics import correlation

import pytest

from shelfcast.queries import evaluation
from shelfcast.queries.catalog import QUERIES
from shelfcast.schema import MODEL_FEATURES
from shelfcast.sources.staging import stage
from tests.by_hand import (
    FORWARD_HOLDOUT,
    FORWARD_TRAIN,
    MODEL,
    PLACEHOLDER_HOLDOUT_DAYS,
    THREE_SERIES_SALES,
    TREES,
    assert_rows,
    at,
    compute_error_metrics,
    date_for_day,
    make_forecast_run,
    scores,
    make_sale_row,
    make_tree_stump,
    tables,
)
from tests.support import make_model_row


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **table_rows: QUERIES[name](
        spark, tables(tmp_path, **{"pos_daily": THREE_SERIES_SALES} | table_rows)
    )


def test_forecast_holdout_join(query):
    runs = (
        make_forecast_run(40, 1, issued=38, days=3, bounds=(0, 2))
        + make_forecast_run(42, 5, issued=39, days=1) * 2
        + make_forecast_run(69, 9, 68)
    )
    expected = [
        ("S1", "K1", date_for_day(41), 41, 273, 1, 0, 2, at(38, 23)),
        ("S1", "K1", date_for_day(42), 42, 280, 5, None, None, at(39, 23)),
    ]
    assert_rows(query("forecast_holdout_join", past_forecasts=runs), expected)


def test_metrics_by_series(query):
    # Errors for the rising series are 7 * (4, 3, 2, 1, 0, -1, ..., -23), and its total demand is 10,290.
    mape = sum(abs(39 - t) / (t + 4) for t in FORWARD_HOLDOUT) / 28
    expected = [
        (
            "S1",
            "K1",
            28,
            2002 / 28,
            7 * math.sqrt(4354 / 28),
            2002 / 10290,
            mape,
            -1862 / 10290,
        ),
        ("S1", "K2", 28, 1, 1, 1 / 14, 1 / 14, 1 / 14),
        ("S2", "K1", 28, 15, 15, math.nan, 15, math.nan),
    ]
    assert_rows(query("metrics_by_series"), expected)


def test_metrics_by_level(query):
    pairs_by_grain = {
        "series": scores(FORWARD_HOLDOUT),
        "store": [
            pair for t in FORWARD_HOLDOUT for pair in ((7 * t + 42, 316), (0, 15))
        ],
        "sku": [
            pair for t in FORWARD_HOLDOUT for pair in ((7 * t + 28, 316), (14, 15))
        ],
        "chain": [(7 * t + 42, 331) for t in FORWARD_HOLDOUT],
    }
    assert_rows(
        query("metrics_by_level"),
        [
            (grain, len(pairs), *compute_error_metrics(pairs))
            for grain, pairs in pairs_by_grain.items()
        ],
    )


def test_worst_series_per_store(query):
    # Against a weekly forecast of 15, daily units of 0, 1 and 2 give errors of 15, 8 and 1 on each of 28 days.
    units_by_sku = {"z": 0, "b": 1, "B": 1, "é": 1, "c": 2, "d": 2}
    sales = [
        make_sale_row(t, daily_units, sku=sku)
        for sku, daily_units in units_by_sku.items()
        for t in range(70)
    ]
    ranked = enumerate(
        [("z", 15, 0), ("B", 8, 7), ("b", 8, 7), ("é", 8, 7), ("c", 1, 14)], 1
    )
    expected = [
        ("S1", rank, sku, 28 * error, 28 * y, error / 41)
        for rank, (sku, error, y) in ranked
    ]
    assert_rows(query("worst_series_per_store", pos_daily=sales), expected)


def test_absent_feature_impact(query):
    impact_by_feature = dict.fromkeys(["none", *MODEL_FEATURES], (0, 301, 15))
    impact_by_feature |= {"units_lag_1": (28, 15, 15), "avg_price": (84, 293, 7)}
    expected = [
        (
            feature,
            n_changed,
            *compute_error_metrics(
                scores(FORWARD_HOLDOUT, rising_yhat, flat_yhat), "wmape", "bias"
            ),
        )
        for feature, (n_changed, rising_yhat, flat_yhat) in impact_by_feature.items()
    ]
    assert_rows(query("absent_feature_impact"), expected)


def test_stockout_forecast_bias(query):
    # The stockout on days 40-42 is in the lookahead window for days 33-41 and the lookback window for days 40-48.
    sales = [make_sale_row(t, 0 if 40 <= t <= 42 else 3) for t in range(70)]
    labels_by_flags = {
        (False, False): [21] * 19,
        (False, True): [18, 15, 12, 12, 12, 12, 12],
        (True, True): [15, 18],
        (True, False): [21] * 7,
    }
    expected = [
        (
            *stockout_flags,
            len(ys),
            *compute_error_metrics([(y, 15) for y in ys], "wmape", "bias"),
        )
        for stockout_flags, ys in labels_by_flags.items()
    ]
    assert_rows(query("stockout_forecast_bias", pos_daily=sales), expected)


def test_feature_convention_gap(query):
    # An extra window row lowers the rising series' means by 0.5. In 2025, ISO weeks are one higher except on Sundays.
    model = make_model_row(1, 1, make_tree_stump(0, "units_ma_7", 46.25, 0, 6, 0))
    expected = [
        ("units_ma_7", 126, 42, 0.5 / 3, 0.5),
        ("units_ma_28", 126, 42, 0.5 / 3, 0.5),
        ("week_of_year", 126, 108, 6 / 7, 1),
        ("yhat", 126, 1, 6 / 126, 6),
    ]
    assert_rows(query("feature_convention_gap", saved_models=[model]), expected)


def test_label_leakage_audit(query):
    # A single sale on day 45 contributes to the placeholder labels for days 44-50 and the forward labels for days 38-44.
    sales = [
        make_sale_row(t, t == 45 and 9 or 0, price=None if t == 50 else 2.0)
        for t in range(70)
    ]
    days = range(34, 63)
    lag_indicator = [t == 46 for t in days]
    expected = [
        (
            "units_lag_1",
            29,
            *(
                correlation(lag_indicator, [start <= t < start + 7 for t in days])
                for start in (44, 38)
            ),
        ),
        ("units_lag_28", 29, None, None),
        ("avg_price", 28, None, None),
    ]
    audit_df = query("label_leakage_audit", pos_daily=sales)
    assert_rows(
        audit_df.filter(audit_df.feature.isin([row[0] for row in expected])), expected
    )


def test_model_leaderboard(query):
    models = [
        MODEL,
        make_model_row(5, None, name="other", base=14.0),
        make_model_row(30, 1, TREES, base=10 - 1e-8),
    ]
    expected = [
        (
            20,
            "weekly_demand",
            2,
            84,
            *compute_error_metrics(scores(FORWARD_HOLDOUT)),
            1,
        ),
        (
            30,
            "weekly_demand",
            1,
            84,
            *compute_error_metrics(scores(FORWARD_HOLDOUT, 301 - 1e-8, 15 - 1e-8)),
            2,
        ),
        (
            5,
            "other",
            None,
            84,
            *compute_error_metrics(scores(FORWARD_HOLDOUT, 14, 14)),
            3,
        ),
    ]
    assert_rows(query("model_leaderboard", saved_models=models), expected)


def test_weekly_gate_backtest(query):
    # Days 28-34 have a label of 140, and day 33 is a Sunday. A forecast of 189 is exactly 35% too high.
    sales = [make_sale_row(t, 20) for t in range(42)] + [
        make_sale_row(t, 20, sku="K2") for t in range(36)
    ]
    models = [make_model_row(1, 1, base=189.0), make_model_row(2, 2, base=84.0)]
    models += [make_model_row(3, None), make_model_row(4, 1, name="other")]
    gate_results = {1: (0.35, 0.35, True), 2: (0.4, -0.4, False)}
    weeks = [(date_for_day(26), 6, 2), (date_for_day(33), 2, 1)]
    expected = [
        (version, version, *week, *result)
        for version, result in gate_results.items()
        for week in weeks
    ]
    assert_rows(
        query("weekly_gate_backtest", pos_daily=sales, saved_models=models), expected
    )


def test_naive_benchmark(query):
    expected = []
    label_configs = {
        "forward": (FORWARD_HOLDOUT, 28),
        "placeholder": (PLACEHOLDER_HOLDOUT_DAYS, -14),
    }
    for label_type, (days, offset) in label_configs.items():
        # The mean training label of the rising series is 245 for both label types.
        forecasts = {
            "boosted": scores(days, offset=offset),
            "train_mean": scores(days, 259 / 3, 259 / 3, offset),
        }
        for name, lag_days in {"lag_7": 7, "ma_7": 3.5, "ma_28": 14}.items():
            forecasts[name] = [
                pair
                for t in days
                for pair in ((7 * t + offset, 7 * (t - lag_days)), (14, 14), (0, 0))
            ]
        expected += [
            (label_type, name, 84, *compute_error_metrics(pairs))
            for name, pairs in forecasts.items()
        ]
    assert_rows(query("naive_benchmark"), expected)


def test_saved_model_loss_curve(query):
    expected = [
        (
            n_trees,
            *(
                compute_error_metrics(scores(days, *predictions), "rmse")[0]
                for days in (FORWARD_TRAIN, FORWARD_HOLDOUT)
            ),
        )
        for n_trees, predictions in {1: (300, 14), 2: (301, 15)}.items()
    ]
    assert_rows(query("saved_model_loss_curve"), expected)


def test_model_registry_lifecycle(query):
    models = [MODEL, make_model_row(10, 1, default=True, base=5.0)]
    models += [make_model_row(31, None), make_model_row(32, None, TREES, base=11.0)]
    (wmape,) = compute_error_metrics(
        scores(PLACEHOLDER_HOLDOUT_DAYS, 302, 16, offset=-14), "wmape"
    )
    expected = [
        (1, "pin", 10, None, None, 2, 10, 1, 3, 15),
        (2, "register", 31, 1, None, 2, 10, 1, 3, 15),
        (3, "register", 32, wmape, 3, 3, 10, 1, 3, 15),
        (4, "unpin", None, None, None, 3, 32, 3, 3, 302 + 16 + 16),
    ]
    assert_rows(query("model_registry_lifecycle", saved_models=models), expected)


def test_lifecycle_stages_only_latest_rows_per_series(query, monkeypatch):
    staged_dfs = {}
    monkeypatch.setattr(
        evaluation,
        "stage",
        lambda df, purpose: staged_dfs.setdefault(purpose, stage(df, purpose)),
    )
    query("model_registry_lifecycle")
    assert staged_dfs["features"].count() == 3 * (len(PLACEHOLDER_HOLDOUT_DAYS) + 1)


def test_lifecycle_gate_uses_latest_labelled_days_for_edge_case_sales(spark, tmp_path):
    # In these synthetic sales, labels end on day 48, well before the last row, so the holdout covers days 34-48.
    rows = [make_sale_row(t, 2 if t < 50 else None) for t in range(100)]
    rows += [
        make_sale_row(t, 1 if t < 50 else math.nan, sku="K2") for t in range(100)
    ] * 2
    rows += [make_sale_row(t, 9, sku="ended") for t in range(-60, 0)] + [
        make_sale_row(t, 9, store=None) for t in range(100)
    ]
    models = [make_model_row(10, 1, base=5.0), make_model_row(31, None, base=7.0)]
    steps_df = evaluation.model_registry_lifecycle(
        spark, tables(tmp_path, pos_daily=rows, saved_models=models), date_for_day(99)
    )
    expected = [("pin", None, 3, 15), ("register", 0.5, 3, 15), ("unpin", None, 3, 15)]
    assert_rows(steps_df.select("action", "wmape", "n_series", "total_yhat"), expected)


def test_lifecycle_registers_no_model_without_sales(spark, tmp_path):
    steps_df = evaluation.model_registry_lifecycle(
        spark, tables(tmp_path, saved_models=[MODEL, make_model_row(31, None)])
    )
    assert_rows(
        steps_df.filter("action = 'register'"),
        [(2, "register", 31, math.nan, None, 2, 20, 2, 0, 0)],
    )

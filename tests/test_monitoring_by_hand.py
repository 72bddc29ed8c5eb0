"""Test each monitoring query on small datasets covering boundaries and null handling. All requests are synthetic."""

import json
import math

import pytest

from shelfcast.queries.catalog import QUERIES
from tests.by_hand import (
    THREE_SERIES_SALES,
    assert_rows,
    at,
    date_for_day,
    make_forecast_run,
    make_sale_row,
    tables,
)


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **rows_by_table: QUERIES[name](
        spark, tables(tmp_path, **{"pos_daily": THREE_SERIES_SALES} | rows_by_table)
    )


def make_request_row(
    request_id: int, received_at, store="S1", sku="K1", **features
) -> tuple:
    return (
        request_id,
        received_at,
        json.dumps({"store_id": store, "sku_id": sku, "features": features}),
    )


def test_forecast_sanity_check(query):
    runs = (
        make_forecast_run(51, 1, issued=50)
        + make_forecast_run(61, 35, issued=60) * 2
        + make_forecast_run(61, 0, issued=60, store="S2")
    )
    runs += make_forecast_run(51, 2, issued=50, sku="K2") + make_forecast_run(
        61, 2, issued=60, sku="K2", days=6
    )
    expected = [
        ("S1", "K1", date_for_day(60), 245, 301, 56 / 245, False),
        ("S2", "K1", date_for_day(60), 0, 15, 15, True),
    ]
    assert_rows(query("forecast_sanity_check", past_forecasts=runs), expected)


def test_model_vs_baseline_weekly(query):
    runs = (
        make_forecast_run(41, 40, issued=40) * 2
        + make_forecast_run(63, 3, issued=62, sku="K2")
        + make_forecast_run(29, 1, issued=28, store="S2")
    )
    # Excluded runs: no features at the forecast origin, no sales on the last day, and an incomplete horizon.
    runs += (
        make_forecast_run(28, 9, issued=27)
        + make_forecast_run(64, 9, issued=63)
        + make_forecast_run(50, 9, issued=49, days=6)
    )
    expected = [
        ("fast", "baseline", 2, (28 + 7) / 2, 35 / 322, -21 / 322),
        ("fast", "boosted", 2, (7 + 1) / 2, 8 / 322, -6 / 322),
        ("slow", "baseline", 1, 7, math.nan, math.nan),
        ("slow", "boosted", 1, 15, math.nan, math.nan),
    ]
    assert_rows(query("model_vs_baseline_weekly", past_forecasts=runs), expected)


def test_baseline_error_by_lead(query):
    sales = [
        make_sale_row(10, 99),
        make_sale_row(11, 3),
        make_sale_row(11, 1),
        make_sale_row(12, 0),
        make_sale_row(13, None),
    ]
    runs = make_forecast_run(10, 1, issued=10, days=5) * 2 + make_forecast_run(
        12, 4, issued=11, days=1
    )
    expected = [
        (1, 2, 3.5, math.sqrt(12.5), 7 / 4, (3 / 4 + 4) / 2, 1 / 4),
        (2, 1, 1, 1, math.nan, 1, math.nan),
    ]
    assert_rows(
        query("baseline_error_by_lead", pos_daily=sales, past_forecasts=runs), expected
    )


def test_baseline_interval_coverage(query):
    runs = make_forecast_run(
        9, 11, issued=1, days=6, bounds=(10, 12)
    ) * 2 + make_forecast_run(14, 11, issued=2, days=1)
    runs += make_forecast_run(
        69, 2, issued=1, sku="K2", bounds=(-3, 5)
    ) + make_forecast_run(70, 1, issued=1, store="S2", bounds=(0, 1))
    assert_rows(
        query("baseline_interval_coverage", past_forecasts=runs),
        [("S1", 6, 1, 1, 4 / 6, (5 * 2 + 8) / 6)],
    )


def test_served_prediction_accuracy(query):
    requests = [make_request_row(1, at(62, 23), units_lag_1=9, avg_price=2)] * 2 + [
        make_request_row(2, at(62)),
        make_request_row(3, at(63)),
    ]
    requests += [
        make_request_row(4, at(-8)),
        make_request_row(5, at(10), store="S2"),
        make_request_row(6, at(10), store="S3"),
    ]
    # The predictions for requests 1 and 2 are 301 and 7; actual sales for days 63 to 69 total 462.
    expected = [
        ("S1", 3, 2, 616 / 924, -616 / 924),
        ("S2", 1, 1, math.nan, math.nan),
        ("S3", 1, 0, None, None),
    ]
    assert_rows(
        query("served_prediction_accuracy", predict_requests=requests), expected
    )


def test_request_feature_drift(query):
    # The training rows have lag values of 33 to 39 (mean 36, standard deviation 2) and a constant price of 2.
    single_requests = [
        make_request_row(1, at(61), units_lag_1="39", avg_price=3)
    ] * 2 + [make_request_row(2, at(68))]
    batch_request = (
        1,
        at(67, 23),
        json.dumps(
            {
                "rows": [
                    {"features": {"units_lag_1": 41}},
                    {"features": {"UNITS_LAG_1": 1}},
                ]
            }
        ),
    )
    request_logs = {
        "predict_requests": single_requests,
        "batch_requests": [batch_request],
    }
    drift_df = query(
        "request_feature_drift", pos_daily=THREE_SERIES_SALES[::3], **request_logs
    )
    expected = [
        (date_for_day(61), "units_lag_1", 2, 1, 1, 40, 36, 2),
        (date_for_day(61), "avg_price", 1, 2, 1, 3, 2, None),
        (date_for_day(68), "units_lag_1", 0, 1, 0, None, 36, None),
        (date_for_day(68), "avg_price", 0, 1, 0, None, 2, None),
    ]
    assert_rows(
        drift_df.filter(drift_df.feature.isin("units_lag_1", "avg_price")), expected
    )


def test_request_feature_skew(query):
    requests = [
        make_request_row(1, at(50, 23), units_lag_1=49.0005, avg_price=200),
        make_request_row(2, at(51), units_lag_1=47),
    ]
    skew_df = query(
        "request_feature_skew",
        predict_requests=[
            *requests,
            requests[0],
            make_request_row(3, at(27), units_lag_1=1),
        ],
    )
    expected = [
        ("units_lag_1", 2, 1, -2.9995 / 2, 3.0005 / 2),
        ("avg_price", 1, 1, 198, 198),
    ]
    expected += [("dow", 0, 0, None, None)]
    assert_rows(
        skew_df.filter(skew_df.feature.isin([row[0] for row in expected])), expected
    )


def test_request_traffic_stream(query):
    single_requests = [make_request_row(1, at(5, 9))] * 2 + [
        (2, at(5, 9, 59), None),
        (3, at(5, 10), "{}"),
    ]
    batch_requests = [
        (1, at(5, 9), json.dumps({"rows": [{"features": {}}] * 3})),
        (2, at(5, 9, 30), '{"rows": []}'),
    ]
    expected = [
        ("single", at(5, 9), 2, 1, 1, 0, 0, 1),
        ("single", at(5, 10), 1, 0, 0, 1, 0, 0),
        ("batch", at(5, 9), 2, 1, 0, 0, 1, 3),
    ]
    assert_rows(
        query(
            "request_traffic_stream",
            predict_requests=single_requests,
            batch_requests=batch_requests,
        ),
        expected,
    )


def test_forecast_error_stream(query):
    sales = [
        make_sale_row(1, 10),
        make_sale_row(1, 10),
        make_sale_row(2, 20),
        make_sale_row(2, -5, sku="K2"),
        make_sale_row(3, 0),
        make_sale_row(4, None),
        make_sale_row(9, 1),
    ]
    runs = (
        make_forecast_run(1, 99, issued=-1)
        + make_forecast_run(1, 27, issued=0) * 2
        + make_forecast_run(2, 0, issued=0, sku="K2")
    )
    expected = [
        ("S1", date_for_day(1), 1, 20, 7, 0.35, False),
        ("S1", date_for_day(2), 2, 15, 12, 12 / 25, True),
        ("S1", date_for_day(3), 1, 0, 27, math.nan, False),
    ]
    assert_rows(
        query("forecast_error_stream", pos_daily=sales, past_forecasts=runs), expected
    )

import pytest

from shelfcast.functions.request_body import BATCH, SINGLE
from shelfcast.operators import requests
from shelfcast.schema import REQUEST_LOG_SCHEMA
from tests.support import column, frame, timestamp_for_day, make_decision_stump


def single(features_json: str, extra_fields: str = "") -> str:
    return f'{{"store_id": "S1", "sku_id": "K1", "features": {features_json}{extra_fields}}}'


def log(spark, route, bodies):
    rows = [
        (route, request_id, timestamp_for_day(0), body)
        for request_id, body in enumerate(bodies)
    ]
    return frame(spark, {"route": "string", **REQUEST_LOG_SCHEMA}, rows * 2)


# All request bodies are synthetic, and many are intentionally malformed or invalid.
EXPECTED_STATUSES = {
    SINGLE: {
        single("{}"): "ok",
        f' \n{single("{}")}\t': "ok",
        single('{"dow": "-1.5e2", "rain": 1E3}', ', "note": [null]'): "ok",
        single('{"dow": null, "dow": 1}'): "ok",
        single("[]", ', "features": {}'): "ok",
        single("{}", ', "sku_id": "\\ud800"'): "ok",
        None: "malformed",
        "": "malformed",
        "null": "malformed",
        f'[{single("{}")}]': "malformed",
        single("{}")[:-1]: "malformed",
        single("{}") + " x": "malformed",
        single("{}") * 2: "malformed",
        single("{}").replace('"', "'"): "malformed",
        single("{}", ","): "malformed",
        single('{"dow": NaN}'): "malformed",
        single('{"dow": 01}'): "malformed",
        single("{}", ', "note": "a\tb"'): "malformed",
        "[" * 100_000: "malformed",
        "{}": "invalid",
        single("null"): "invalid",
        single('"{}"'): "invalid",
        single("{}", ', "store_id": 7'): "invalid",
        single("{}").replace("sku_id", "SKU_ID"): "invalid",
        single('{"dow": 1, "dow": null}'): "invalid",
        single('{"rain": true}'): "invalid",
        single('{"dow": 1e999}'): "invalid",
        single(f'{{"dow": {"9" * 5000}}}'): "invalid",
        **{
            single(f'{{"dow": "{text}"}}'): "invalid"
            for text in ("", " 1", "1\\n", "+1", ".5", "1_0", "NaN", "１")
        },
    },
    BATCH: {
        '{"rows": [{"features": {}, "line": 1}]}': "ok",
        '{"rows": []}': "empty_batch",
        '{"rows": [{"features": {}}], "rows": []}': "empty_batch",
        '{"rows": [{"features": {}}': "malformed",
        '{"Rows": []}': "invalid",
        '{"rows": {}}': "invalid",
        '{"rows": [{"features": {}}, null]}': "invalid",
        '{"rows": [{"features": {}}, {"features": {"dow": "n/a"}}]}': "invalid",
    },
}


@pytest.mark.parametrize("route", EXPECTED_STATUSES)
def test_assigns_one_status_per_request(spark, route):
    decoded_df = requests.decode(log(spark, route, EXPECTED_STATUSES[route]))
    statuses = column(decoded_df, "status", "request_id")
    assert (
        dict(zip(EXPECTED_STATUSES[route], statuses, strict=True))
        == EXPECTED_STATUSES[route]
    )
    expected_rejections = {
        body: status
        for body, status in EXPECTED_STATUSES[route].items()
        if status != "ok"
    }
    assert (
        dict(requests.refused(decoded_df).select("body", "status").collect())
        == expected_rejections
    )


def test_features_are_ordered_and_missing_values_default_to_zero(spark):
    body = single(
        '{"is_weekend": 1, "units_lag_7": 3, "UNITS_LAG_1": 9, "units_lag_7": "2.5", "\\u0064ow": 6e0}'
    )
    items_df = requests.items(requests.decode(log(spark, SINGLE, [body])))
    assert items_df.select(requests.fill_missing_features(items_df.features)).first()[
        0
    ] == [0, 2.5, 0, 0, 0, 0, 0, 0, 6, 0, 0, 1]


def test_single_responses_echo_store_and_sku_ids(spark):
    bodies = [
        single('{"units_lag_1": 5}', ', "sku_id": "gr\\u00f6\\u00dfe "'),
        single("{}"),
        single("[]"),
    ]
    responses_df = requests.score_singles(
        requests.decode(log(spark, SINGLE, bodies)), make_decision_stump(spark)
    )
    assert responses_df.orderBy("request_id").select(
        "status", "store_id", "sku_id", "yhat"
    ).collect() == [
        ("ok", "S1", "größe ", 2),
        ("ok", "S1", "K1", 1),
        ("rejected", None, None, None),
    ]


def test_batch_predictions_preserve_item_order(spark):
    lags = [i % 7 for i in range(3000)]
    large_batch = (
        '{"rows": ['
        + ", ".join(f'{{"features": {{"units_lag_1": {lag}}}}}' for lag in lags)
        + "]}"
    )
    bodies = [None, large_batch, '{"rows": []}', '{"rows": [{"features": {}}]}']
    responses_df = requests.score_batches(
        requests.decode(log(spark, BATCH, bodies)), make_decision_stump(spark)
    )
    assert column(responses_df, "status", "request_id") == [
        "rejected",
        "ok",
        "empty_batch",
        "ok",
    ]
    assert column(responses_df, "yhat", "request_id") == [
        None,
        [1 if lag < 5 else 2 for lag in lags],
        None,
        [1],
    ]


def test_returns_null_predictions_when_all_requests_are_malformed(spark):
    responses_df = requests.score_singles(
        requests.decode(log(spark, SINGLE, [None, "x"])), make_decision_stump(spark)
    )
    assert column(responses_df, "yhat", "request_id") == [None, None]

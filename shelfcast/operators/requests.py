"""Validate and score logged prediction requests. Invalid requests get an error status and never fail the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from shelfcast.functions import calendar
from shelfcast.functions.request_body import EMPTY_BATCH, OK, STATUSES, decode_body
from shelfcast.models.trees import TreeModel
from shelfcast.schema import MODEL_FEATURES, SERIES_KEYS

REJECTED = "rejected"

# Default value for features omitted from a request.
MISSING_FEATURE_DEFAULT = 0.0

TRAFFIC_COUNT_COLUMNS = [
    "n_requests",
    *(f"n_{status}" for status in STATUSES),
    "n_items",
]


def decode(request_log: DataFrame) -> DataFrame:
    """Deduplicate and decode a request log with a ``route`` column, adding status, ids, ``items`` and ``n_items``.

    Rows with the same id are assumed to be exact duplicates. They are combined before the shuffle, and each body is
    decoded once. The raw body is retained only for invalid requests.
    """
    requests = request_log.distinct().withColumn(
        "decoded", decode_body(col("route"), col("body"))
    )
    return requests.select(*request_log.columns, "decoded.*").withColumns(
        {
            "body": when(col("status") != OK, col("body")),
            "n_items": zeroifnull(array_size("items")),
        }
    )


def filter_valid_requests(decoded: DataFrame) -> DataFrame:
    """Return the requests that can be scored."""
    return decoded.filter(col("status") == OK)


def refused(decoded: DataFrame) -> DataFrame:
    """Return invalid requests with their raw body and error status."""
    return decoded.filter(col("status") != OK).select(
        "route", "request_id", "received_at", "status", "body"
    )


def items(decoded: DataFrame) -> DataFrame:
    """Explode valid requests into one row per item, with a zero-based ``item_no`` and the raw ``features``."""
    return decoded.select("*", posexplode("items").alias("item_no", "features")).drop(
        "items", "body"
    )


def fill_missing_features(features: Column) -> Column:
    """Build the model's input vector, replacing null features with ``MISSING_FEATURE_DEFAULT``."""
    return array(
        *(
            coalesce(features[i], lit(MISSING_FEATURE_DEFAULT))
            for i in range(len(MODEL_FEATURES))
        )
    )


def _response_status() -> Column:
    return (
        when(col("status").isin(OK, EMPTY_BATCH), col("status"))
        .otherwise(REJECTED)
        .alias("status")
    )


def score_batches(decoded: DataFrame, model: TreeModel) -> DataFrame:
    """Score batch requests, preserving item order. Arrays are scored in place to avoid exploding and regrouping."""
    predictions = model.predict_each(col("items"), MISSING_FEATURE_DEFAULT)
    return decoded.select(
        "request_id", "received_at", _response_status(), predictions.alias("yhat")
    )


def score_singles(decoded: DataFrame, model: TreeModel) -> DataFrame:
    """Score single-item requests, returning each request's ids and prediction."""
    prediction = get(model.predict_each(col("items"), MISSING_FEATURE_DEFAULT), 0)
    return decoded.select(
        "request_id",
        "received_at",
        _response_status(),
        *SERIES_KEYS,
        prediction.alias("yhat"),
    )


def aggregate_hourly_traffic(decoded: DataFrame) -> DataFrame:
    """Count total requests, requests by status and items, per route and clock hour."""
    return decoded.groupBy(
        "route", calendar.hour_start("received_at").alias("hour_start")
    ).agg(
        count("*").alias("n_requests"),
        *(
            count_if(col("status") == status).alias(f"n_{status}")
            for status in STATUSES
        ),
        F.sum("n_items").alias("n_items"),
    )

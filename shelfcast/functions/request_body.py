"""Strict JSON decoding of scoring request bodies.

Spark's JSON functions cannot enforce these rules: they accept trailing text after the closing brace, accept a number
where a string is required, or reject duplicate keys instead of keeping the last value. Bodies are therefore parsed in
Arrow batches with the standard library's decoder. As the JSON standard allows, it limits nesting depth: a body nested
thousands of levels deep, even in an ignored field, is treated as malformed.
"""

import json
import math
import re
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelfcast.schema import MODEL_FEATURES, SERIES_KEYS

SINGLE, BATCH = "single", "batch"
OK, MALFORMED, INVALID, EMPTY_BATCH = STATUSES = (
    "ok",
    "malformed",
    "invalid",
    "empty_batch",
)

_JSON_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_DECODED_SQL = "struct<status: string, store_id: string, sku_id: string, items: array<array<double>>>"
_DECODED_ARROW = pa.struct(
    {
        "status": pa.string(),
        "store_id": pa.string(),
        "sku_id": pa.string(),
        "items": pa.list_(pa.list_(pa.float64())),
    }
)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _require_field(payload: Any, name: str, expected_type: type) -> Any:
    if type(payload) is not dict or type(payload.get(name)) is not expected_type:
        raise TypeError(f"{name} is absent or of the wrong type")
    return payload[name]


def _extract_feature_vector(payload: Any) -> list[float | None]:
    features = _require_field(payload, "features", dict)
    for name, value in features.items():
        if type(value) is str and _JSON_NUMBER.fullmatch(value):
            features[name] = value = float(value)
        if type(value) is not float or not math.isfinite(value):
            raise TypeError(f"{name} is not a finite number")
    return [features.get(name) for name in MODEL_FEATURES]


def _decode_request(
    decoder: json.JSONDecoder, route: str, body: bytes | None
) -> dict[str, Any]:
    try:
        request = decoder.decode((body or b"").decode())
    except (ValueError, RecursionError):
        return {"status": MALFORMED}
    if type(request) is not dict:
        return {"status": MALFORMED}
    try:
        if route == BATCH:
            items = [
                _extract_feature_vector(item)
                for item in _require_field(request, "rows", list)
            ]
            return {"status": OK, "items": items} if items else {"status": EMPTY_BATCH}
        # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
        ids = {
            name: _require_field(request, name, str).encode(errors="replace")
            for name in SERIES_KEYS
        }
        return {"status": OK, "items": [_extract_feature_vector(request)], **ids}
    except TypeError:
        return {"status": INVALID}


def decode_body(route: Column, body: Column) -> Column:
    """Decode a request body into a struct with its ``status`` and, if that is ``ok``, its ids and ``items``.

    Each item is a feature vector in ``MODEL_FEATURES`` order, with null for features missing from the request.
    """

    @arrow_udf(_DECODED_SQL)
    def decode(routes: pa.Array, bodies: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_int=float, parse_constant=_reject_json_constant
        )
        requests = zip(routes.to_pylist(), bodies.to_pylist())
        return pa.array(
            [_decode_request(decoder, *request) for request in requests], _DECODED_ARROW
        )

    # If the UDF were deterministic, Spark would inline it into every filter on its result and decode each body again.
    return decode.asNondeterministic()(route, body.cast("binary"))

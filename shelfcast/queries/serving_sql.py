"""DuckDB SQL for the replenishment and request queries."""

from shelfcast.queries.snapshot_sql import (
    FEATURE_NAMES,
    FEATURES,
    HAS_IDS,
    OBSERVED,
    PANEL,
    VERSIONS,
    panel,
    build_scoring_sql,
    drop_warmup_rows,
    with_features,
)


def newest(rows: str) -> str:
    """The last row of each identified series."""
    return f"SELECT * FROM ({rows}) WHERE {HAS_IDS} QUALIFY ds = max(ds) OVER (PARTITION BY store_id, sku_id)"


NEXT_WEEK_DEMAND = f"SELECT store_id, sku_id, ds, model_version, yhat FROM ({build_scoring_sql(newest(FEATURES))})"

COLD_START_DEMAND = f"""
WITH recent AS MATERIALIZED (FROM ({OBSERVED}) WHERE ds > '2025-06-02'),
established AS MATERIALIZED (FROM recent SEMI JOIN ({FEATURES}) USING (store_id, sku_id)),
weekdays AS (
    SELECT dayofweek(ds) AS dow, nullif(avg(abs(units)), 0) / (SELECT avg(abs(units)) FROM established) AS busy
    FROM established GROUP BY dayofweek(ds)),
products AS (SELECT sku_id, avg(units) AS product_mean FROM established GROUP BY ALL),
stores AS (
    SELECT store_id, if(sum(product_mean) > 1e-9, sum(units) / sum(product_mean), NULL) AS store_size
    FROM established JOIN products USING (sku_id) GROUP BY ALL),
starters AS (
    SELECT store_id, sku_id, count(*) AS n_days, sum(units) AS sold, sold / sum(coalesce(busy, 1)) AS own
    FROM recent ANTI JOIN established USING (store_id, sku_id) LEFT JOIN weekdays ON dow = dayofweek(ds)
    GROUP BY store_id, sku_id HAVING sold > 0)
SELECT store_id, sku_id, n_days, sold AS units, product_mean * coalesce(store_size, 1) AS usual_units,
       7 * if(usual_units > 1e-9, usual_units * (own / usual_units) ** (1 / (1 + 0.5 / sold + 0.05 / n_days)), own)
       AS yhat
FROM starters LEFT JOIN products USING (sku_id) LEFT JOIN stores USING (store_id)"""


def _build_features_as_of_sql(as_of: str) -> str:
    known = f"(FROM pos_daily WHERE loaded_at < TIMESTAMP '{as_of} 07:00:00' + INTERVAL 1 DAY)"
    counted = "count(*) OVER (PARTITION BY store_id, sku_id) AS feature_rows"
    return f"SELECT *, DATE '{as_of}' AS as_of, {counted} FROM ({drop_warmup_rows(with_features(panel(known, as_of)))})"


_RUNS = " UNION ALL ".join(
    f"({newest(_build_features_as_of_sql(f'2025-06-{day:02d}'))})"
    for day in (9, 16, 23, 30)
)
_REVISED_FEATURES = f"FROM ({_build_features_as_of_sql('2025-06-30')}) SEMI JOIN runs USING (store_id, sku_id, ds)"

WEEKLY_FORECAST_REPLAY = f"""
WITH runs AS MATERIALIZED ({build_scoring_sql(_RUNS)})
SELECT runs.as_of, store_id, sku_id, ds, runs.feature_rows, runs.yhat, revised.yhat AS revised_yhat
FROM runs LEFT JOIN ({build_scoring_sql(_REVISED_FEATURES)}) revised USING (store_id, sku_id, ds)"""

_WEEKLY_CTES = ", ".join(
    f"""
week_{week} AS MATERIALIZED (
    SELECT store_id, sku_id, {week} AS week_no, ds AS origin_ds, greatest(yhat, 0) AS yhat, avg_price
    FROM ({build_scoring_sql(newest(with_features(f"FROM history_{week}")))})),
history_{week + 1} AS MATERIALIZED (
    FROM history_{week}
    UNION ALL SELECT store_id, sku_id, origin_ds + unnest(range(1, 8))::INT, yhat / 7, avg_price, 0 FROM week_{week})"""
    for week in (1, 2, 3, 4)
)

RECURSIVE_WEEKLY_FORECAST = f"""
WITH history_1 AS (FROM ({PANEL}) QUALIFY count(*) OVER (PARTITION BY store_id, sku_id) >= 29), {_WEEKLY_CTES}
SELECT * EXCLUDE (avg_price) FROM (FROM week_1 UNION ALL FROM week_2 UNION ALL FROM week_3 UNION ALL FROM week_4)"""

_DEFAULT_MODEL = (
    f"{VERSIONS} ORDER BY is_default DESC, model_version DESC, model_id DESC LIMIT 1"
)
_PINNED = f"""
    SELECT * EXCLUDE (model_id, display_name) RENAME (model_version AS pinned_version, yhat AS yhat_pinned)
    FROM ({build_scoring_sql(f"FROM ({FEATURES}) QUALIFY ds > max(ds) OVER () - 28", _DEFAULT_MODEL)})"""

SCORE_WITH_ROLLBACK = f"""
SELECT store_id, sku_id, ds, pinned_version, yhat_pinned, model_version AS latest_version, yhat AS yhat_latest
FROM ({build_scoring_sql(_PINNED)})"""

_JSON_NUMBER = "-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?"

# Defines ``decoded`` (a row per request) and ``items`` (a row per accepted item). DuckDB's JSON reader is laxer
# than the query's about trailing commas, NaN and repeated outer names, which the unit tests cover instead.
DECODED_REQUEST_CTES = f"""
requests AS MATERIALIZED (
    SELECT *, try_cast(body AS JSON) AS doc,
           if(route = 'single', [doc], json_extract(doc, '$.rows[*]')) AS holders,
           if(route = 'single', json_type(doc, 'store_id') = 'VARCHAR' AND json_type(doc, 'sku_id') = 'VARCHAR',
              json_type(doc, 'rows') = 'ARRAY') AS has_fields
    FROM (SELECT 'single' AS route, * FROM predict_requests UNION SELECT 'batch', * FROM batch_requests)),
maps AS MATERIALIZED (
    SELECT route, request_id, item_no, json_type(holder, 'features') = 'OBJECT' AS is_map,
           list_reverse(json_keys(holder, 'features')) AS names,
           list_transform(list_reverse(json_extract_string(holder, '$.features.*')),
                          lambda v: if(regexp_full_match(v, '{_JSON_NUMBER}'), try_cast(v AS DOUBLE), NULL)) AS numbers
    FROM (SELECT route, request_id, unnest(holders) AS holder, unnest(range(len(holders)))::INT AS item_no
          FROM requests)),
faults AS (
    SELECT DISTINCT route, request_id, true AS has_fault FROM maps
    WHERE is_map IS NOT true
       OR list_bool_or(list_transform(names, lambda n: isfinite(numbers[list_position(names, n)]) IS NOT true))),
decoded AS MATERIALIZED (
    SELECT route, request_id, received_at,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN has_fields IS NOT true OR has_fault THEN 'invalid'
                WHEN len(holders) = 0 THEN 'empty_batch' ELSE 'ok' END AS status,
           if(status = 'ok', len(holders), 0)::INT AS n_items,
           if(status = 'ok', doc ->> 'store_id', NULL) AS store_id, if(status = 'ok', doc ->> 'sku_id', NULL) AS sku_id
    FROM requests LEFT JOIN faults USING (route, request_id)),
items AS MATERIALIZED (
    SELECT decoded.*, item_no, list_transform({FEATURE_NAMES}, lambda n: numbers[list_position(names, n)]) AS sent,
           list_transform(sent, lambda v: coalesce(v, 0)) AS features
    FROM decoded JOIN maps USING (route, request_id) WHERE status = 'ok')"""

SINGLE_SCORES = build_scoring_sql(
    "FROM items WHERE route = 'single'", vector="features"
)
BATCH_SCORES = build_scoring_sql("FROM items WHERE route = 'batch'", vector="features")

REQUEST_DECODE = f"WITH {DECODED_REQUEST_CTES} SELECT route, request_id, status, n_items FROM decoded"

REQUEST_FEATURE_VECTORS = f"WITH {DECODED_REQUEST_CTES} SELECT route, request_id, item_no, features FROM items"

SCORE_REQUESTS = f"""
WITH {DECODED_REQUEST_CTES}
SELECT request_id, if(status = 'ok', status, 'rejected') AS status, store_id, sku_id, yhat
FROM decoded LEFT JOIN (SELECT request_id, yhat FROM ({SINGLE_SCORES})) USING (request_id) WHERE route = 'single'"""

SCORE_REQUEST_BATCHES = f"""
WITH {DECODED_REQUEST_CTES}, lists AS (SELECT request_id, list(yhat ORDER BY item_no) AS yhat FROM ({BATCH_SCORES}) GROUP BY ALL)
SELECT request_id, if(status IN ('ok', 'empty_batch'), status, 'rejected') AS status, yhat
FROM decoded LEFT JOIN lists USING (request_id) WHERE route = 'batch'"""

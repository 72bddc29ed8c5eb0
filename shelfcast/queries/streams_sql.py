"""DuckDB SQL for the expected output of each streaming job after all input has been processed."""

from shelfcast.queries.serving_sql import (
    BATCH_SCORES,
    DECODED_REQUEST_CTES,
    SINGLE_SCORES,
    newest,
)
from shelfcast.queries.snapshot_sql import (
    NAN,
    LATEST_FORECASTS,
    OBSERVED,
    PANEL,
    panel,
    build_scoring_sql,
    with_features,
)

DAILY_ROLLUP_STREAM = panel(extra="count(*) AS n_rows")

LIVE_DEMAND_FORECAST_STREAM = f"""
SELECT * EXCLUDE (model_id, display_name, model_version) REPLACE (if(units_lag_28 IS NULL, NULL, yhat) AS yhat)
FROM ({build_scoring_sql(newest(with_features(PANEL)))})"""

FORECAST_ERROR_STREAM = f"""
SELECT *, NOT isnan(wmape) AND round(wmape, 6) > 0.35 AS alert FROM (
    SELECT store_id, ds, count(*) AS n_series, sum(o.units) AS units, sum(abs(yhat - o.units)) AS abs_error,
           if(sum(abs(o.units)) = 0, {NAN}, abs_error / sum(abs(o.units))) AS wmape
    FROM ({OBSERVED}) o JOIN ({LATEST_FORECASTS}) USING (store_id, sku_id, ds) GROUP BY store_id, ds)"""

SCORE_REQUEST_STREAM = f"WITH {DECODED_REQUEST_CTES} SELECT request_id, received_at, store_id, sku_id, yhat FROM ({SINGLE_SCORES})"

SCORE_BATCH_STREAM = f"WITH {DECODED_REQUEST_CTES} SELECT request_id, item_no, n_items, yhat FROM ({BATCH_SCORES})"

REQUEST_TRAFFIC_STREAM = f"""
WITH {DECODED_REQUEST_CTES}
SELECT route, date_trunc('hour', received_at) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status = 'malformed') AS n_malformed,
       count(*) FILTER (status = 'invalid') AS n_invalid, count(*) FILTER (status = 'empty_batch') AS n_empty_batch,
       sum(n_items)::BIGINT AS n_items
FROM decoded GROUP BY ALL"""

"""DuckDB SQL for the queries on stored forecasts, served predictions and drift."""

from shelfcast.queries.serving_sql import DECODED_REQUEST_CTES, SINGLE_SCORES
from shelfcast.queries.snapshot_sql import (
    FEATURE_NAMES,
    FEATURE_VECTOR,
    FEATURES,
    LATEST_FORECASTS,
    OBSERVED,
    PLACEHOLDER_FRAMES,
    build_error_metrics_sql,
    build_scoring_sql,
    build_wmape_and_bias_sql,
)

_RUN_ORIGINS = f"""
    FROM (SELECT store_id, sku_id, issued_at, min(ds) - 1 AS ds, max(ds) AS last_ds, count(*) AS n_days,
                 sum(yhat) AS baseline_yhat,
                 issued_at = max(issued_at) OVER (PARTITION BY store_id, sku_id) AS is_newest
          FROM (SELECT DISTINCT * FROM past_forecasts) GROUP BY store_id, sku_id, issued_at)
    JOIN ({FEATURES}) USING (store_id, sku_id, ds) WHERE n_days = 7 AND last_ds = ds + 7"""

FORECAST_SANITY_CHECK = f"""
SELECT store_id, sku_id, ds AS origin_ds, baseline_yhat, yhat AS model_yhat,
       (yhat - baseline_yhat) / greatest(abs(baseline_yhat), 1) AS gap, abs(gap) > 0.35 AS flagged
FROM ({build_scoring_sql(f"{_RUN_ORIGINS} AND is_newest")})"""

_FROM_SERIES_SALES = (
    "FROM observed o WHERE o.store_id = s.store_id AND o.sku_id = s.sku_id"
)

MODEL_VS_BASELINE_WEEKLY = f"""
WITH observed AS ({OBSERVED}),
cases AS (
    SELECT if(units_ma_28 >= 2, 'fast', 'slow') AS segment,
           unnest(['baseline', 'boosted']) AS model, unnest([baseline_yhat, s.yhat]) AS yhat,
           (SELECT if(count(*) = 7, sum(o.units), NULL) {_FROM_SERIES_SALES} AND o.ds - s.ds BETWEEN 1 AND 7) AS y
    FROM ({build_scoring_sql(_RUN_ORIGINS)}) s)
SELECT segment, model, count(*) AS n_cases, avg(abs(yhat - y)) AS mae, {build_wmape_and_bias_sql("y")}
FROM cases WHERE y IS NOT NULL GROUP BY ALL"""

BASELINE_ERROR_BY_LEAD = f"""
SELECT (ds - issued_at::DATE)::INT AS lead_days, count(*) AS n_rows, {build_error_metrics_sql("units")}
FROM (SELECT DISTINCT * FROM past_forecasts) JOIN ({OBSERVED}) USING (store_id, sku_id, ds)
WHERE lead_days >= 1 GROUP BY ALL"""

BASELINE_INTERVAL_COVERAGE = f"""
SELECT store_id, count(*) AS n_rows, count(*) FILTER (units < yhat_lower) AS n_below,
       count(*) FILTER (units > yhat_upper) AS n_above,
       count(*) FILTER (units BETWEEN yhat_lower AND yhat_upper) / count(*) AS coverage,
       avg(yhat_upper - yhat_lower) AS mean_width
FROM ({LATEST_FORECASTS}) JOIN ({OBSERVED}) USING (store_id, sku_id, ds)
WHERE yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL GROUP BY store_id"""

SERVED_PREDICTION_ACCURACY = f"""
WITH {DECODED_REQUEST_CTES}, observed AS ({OBSERVED})
SELECT store_id, count(*) AS n_requests, count(y) AS n_matched, {build_wmape_and_bias_sql("y")}
FROM (SELECT *, (SELECT sum(units) {_FROM_SERIES_SALES} AND o.ds - s.received_at::DATE BETWEEN 1 AND 7) AS y
      FROM ({SINGLE_SCORES}) s WHERE received_at::DATE <= '2025-06-23')
GROUP BY store_id"""

REQUEST_FEATURE_DRIFT = f"""
WITH {DECODED_REQUEST_CTES},
trained AS (
    SELECT feature, avg(x) AS train_mean, stddev_pop(x) AS spread, min(x) AS low, max(x) AS high
    FROM (SELECT unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_VECTOR}) AS x
          FROM ({PLACEHOLDER_FRAMES}) WHERE split = 'train')
    GROUP BY feature)
SELECT received_at::DATE - dayofweek(received_at)::INT AS week_start, feature, count(x) AS n_present,
       count(*) - count(x) AS n_absent, count(*) FILTER (low - x > 1e-6 OR x - high > 1e-6) AS n_out_of_range,
       avg(x) AS request_mean, train_mean, avg(if(low < high, (x - train_mean) / spread, NULL)) AS shift
FROM (SELECT received_at, unnest({FEATURE_NAMES}) AS feature, unnest(sent) AS x FROM items)
LEFT JOIN trained USING (feature) GROUP BY ALL"""

REQUEST_FEATURE_SKEW = f"""
WITH {DECODED_REQUEST_CTES},
gaps AS (
    SELECT unnest({FEATURE_NAMES}) AS feature, unnest(sent) - unnest({FEATURE_VECTOR}) AS gap
    FROM items JOIN ({FEATURES}) USING (store_id, sku_id) WHERE route = 'single' AND ds = received_at::DATE)
SELECT feature, count(gap) AS n_pairs, count(*) FILTER (abs(gap) > 1e-3) AS n_different, avg(gap) AS mean_gap,
       avg(abs(gap)) AS mean_abs_gap
FROM (SELECT unnest({FEATURE_NAMES}) AS feature) LEFT JOIN gaps USING (feature) GROUP BY feature"""

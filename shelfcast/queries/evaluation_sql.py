"""DuckDB reference SQL for the model quality gate, comparison and diagnostic queries."""

from shelfcast.queries.exploration_sql import STOCKOUT_RUNS
from shelfcast.queries.snapshot_sql import (
    FEATURE_NAMES,
    FEATURE_VECTOR,
    FEATURES,
    FORWARD_FRAMES,
    LATEST_MODEL,
    NAN,
    LATEST_FORECASTS,
    OFFLINE_FEATURES,
    PLACEHOLDER_FRAMES,
    VERSIONS,
    leaves,
    build_error_metrics_sql,
    build_scoring_sql,
    build_wmape_and_bias_sql,
)

_PLACEHOLDER_HOLDOUT = f"SELECT * FROM ({PLACEHOLDER_FRAMES}) WHERE split = 'holdout'"
_FORWARD_HOLDOUT = f"SELECT * FROM ({FORWARD_FRAMES}) WHERE split = 'holdout'"
_CANDIDATES = "SELECT * FROM saved_models WHERE display_name = 'weekly_demand' AND model_version IS NULL"
_WMAPE_DENOMINATOR = "greatest(sum(abs(y_units_h7)), 1e-9)"

FORECAST_HOLDOUT_JOIN = f"""
SELECT store_id, sku_id, ds, units, y_units_h7, yhat, yhat_lower, yhat_upper, issued_at
FROM ({_PLACEHOLDER_HOLDOUT}) JOIN ({LATEST_FORECASTS}) USING (store_id, sku_id, ds)"""

QUALITY_GATE = f"""
SELECT count(*) AS holdout_rows, coalesce(sum(abs(y_units_h7 - m.yhat)) / {_WMAPE_DENOMINATOR}, {NAN}) AS wmape_model,
       coalesce(sum(abs(y_units_h7 - b.yhat)) / {_WMAPE_DENOMINATOR}, {NAN}) AS wmape_baseline, wmape_model <= 0.35 AS passed
FROM ({build_scoring_sql(_PLACEHOLDER_HOLDOUT)}) m LEFT JOIN ({LATEST_FORECASTS}) b USING (store_id, sku_id, ds)"""

EVALUATION_REPORT = f"""
SELECT 'boosted' AS model, count(*) AS n_rows, {build_error_metrics_sql()}, 28 AS holdout_days FROM ({build_scoring_sql(_PLACEHOLDER_HOLDOUT)})
UNION ALL SELECT 'baseline', count(*), {build_error_metrics_sql()}, 28 FROM ({FORECAST_HOLDOUT_JOIN})"""

MODEL_PROMOTION = f"""
WITH gated AS (
    SELECT model_id, created_at, coalesce(sum(abs(y_units_h7 - yhat)) / {_WMAPE_DENOMINATOR}, {NAN}) AS wmape,
           wmape <= 0.35 AS passed
    FROM ({_CANDIDATES}) LEFT JOIN ({build_scoring_sql(_PLACEHOLDER_HOLDOUT, _CANDIDATES)}) USING (model_id)
    GROUP BY model_id, created_at)
SELECT model_id, wmape, passed,
       if(passed, (SELECT coalesce(max(model_version), 0) FROM ({VERSIONS}))
                  + row_number() OVER (PARTITION BY passed ORDER BY created_at, model_id), NULL)::INT AS new_version
FROM gated"""

MODEL_LEADERBOARD = f"""
SELECT *, (row_number() OVER (ORDER BY round(mae, 6), model_id))::INT AS model_rank
FROM (SELECT model_id, display_name, model_version, count(*) AS n_rows, {build_error_metrics_sql()}
      FROM ({build_scoring_sql(_FORWARD_HOLDOUT, "FROM saved_models")}) GROUP BY ALL)"""

WEEKLY_GATE_BACKTEST = f"""
SELECT *, wmape <= 0.35 AS passed FROM (
    SELECT model_id, model_version, ds - dayofweek(ds)::INT AS week_start, count(*) AS n_rows,
           count(DISTINCT (store_id, sku_id)) AS n_series, sum(abs(yhat - y_units_h7)) / {_WMAPE_DENOMINATOR} AS wmape,
           sum(yhat - y_units_h7) / {_WMAPE_DENOMINATOR} AS bias
    FROM ({build_scoring_sql(FORWARD_FRAMES, VERSIONS)}) GROUP BY ALL)"""


def _build_benchmark_sql(label_kind: str, frames_sql: str) -> str:
    return f"""
    WITH frames AS ({frames_sql}),
    predictors(predictor) AS (VALUES ('lag_7'), ('ma_7'), ('ma_28'), ('train_mean'), ('boosted')),
    forecasts AS (
        SELECT predictor, y_units_h7,
               coalesce(CASE predictor WHEN 'lag_7' THEN 7 * units_lag_7 WHEN 'ma_7' THEN 7 * units_ma_7
                                       WHEN 'ma_28' THEN 7 * units_ma_28 WHEN 'boosted' THEN yhat
                        ELSE (SELECT avg(y_units_h7) FROM frames WHERE split = 'train') END, 0) AS yhat
        FROM predictors, ({build_scoring_sql("FROM frames WHERE split = 'holdout'")}))
    SELECT '{label_kind}' AS label_kind, predictor, count(yhat) AS n_rows, {build_error_metrics_sql()}
    FROM predictors LEFT JOIN forecasts USING (predictor) GROUP BY predictor"""


NAIVE_BENCHMARK = f"""
({_build_benchmark_sql("placeholder", PLACEHOLDER_FRAMES)}) UNION ALL ({_build_benchmark_sql("forward", FORWARD_FRAMES)})"""

SAVED_MODEL_LOSS_CURVE = f"""
WITH inputs AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, {FEATURE_VECTOR} AS vector FROM ({FORWARD_FRAMES})),
errors AS (
    SELECT tree, split, base_score + sum(leaf) OVER (PARTITION BY row_id ORDER BY tree) - y_units_h7 AS error
    FROM inputs JOIN ({leaves(LATEST_MODEL)}) USING (row_id))
SELECT tree + 1 AS n_trees, sqrt(avg(error ** 2) FILTER (split = 'train')) AS train_rmse,
       sqrt(avg(error ** 2) FILTER (split = 'holdout')) AS holdout_rmse
FROM (SELECT DISTINCT unnest(nodes).tree AS tree FROM ({LATEST_MODEL})) LEFT JOIN errors USING (tree) GROUP BY tree"""

METRICS_BY_SERIES = f"""
SELECT store_id, sku_id, count(*) AS n_rows, {build_error_metrics_sql()} FROM ({build_scoring_sql(_FORWARD_HOLDOUT)}) GROUP BY ALL"""

METRICS_BY_LEVEL = f"""
WITH grains(id, grain) AS (VALUES (0, 'series'), (1, 'store'), (2, 'sku'), (3, 'chain')),
cells AS (
    SELECT grouping(store_id, sku_id) AS id, sum(y_units_h7) AS y, sum(yhat) AS yhat
    FROM ({build_scoring_sql(_FORWARD_HOLDOUT)}) GROUP BY ds, CUBE (store_id, sku_id))
SELECT grain, count(y) AS n_cells, {build_error_metrics_sql("y")} FROM grains LEFT JOIN cells USING (id) GROUP BY grain"""

WORST_SERIES_PER_STORE = f"""
SELECT *, (row_number() OVER (PARTITION BY store_id ORDER BY round(abs_error, 6) DESC, sku_id))::INT AS error_rank,
       abs_error / nullif(sum(abs_error) OVER (PARTITION BY store_id), 0) AS error_share
FROM (SELECT store_id, sku_id, sum(abs(yhat - y_units_h7)) AS abs_error, sum(abs(y_units_h7)) AS demand
      FROM ({build_scoring_sql(_FORWARD_HOLDOUT)}) GROUP BY ALL)
QUALIFY error_rank <= 5"""

_ABSENT_FEATURE = f"unnest({FEATURE_NAMES} || ['none']) AS absent_feature"
_WITH_ABSENT = f"SELECT *, {_ABSENT_FEATURE} FROM ({_FORWARD_HOLDOUT})"
_ABLATED_FEATURE_VECTOR = f"list_transform({FEATURE_VECTOR}, lambda x, slot: if({FEATURE_NAMES}[slot] = absent_feature, 0, x))"

ABSENT_FEATURE_IMPACT = f"""
WITH scores AS (
    SELECT *, max(yhat) FILTER (absent_feature = 'none') OVER (PARTITION BY store_id, sku_id, ds) AS plain
    FROM ({build_scoring_sql(_WITH_ABSENT, vector=_ABLATED_FEATURE_VECTOR)}))
SELECT * REPLACE (coalesce(wmape, {NAN}) AS wmape, coalesce(bias, {NAN}) AS bias) FROM (
    SELECT absent_feature, count(*) FILTER (abs(yhat - plain) > 1e-9) AS changed_rows, {build_wmape_and_bias_sql()}
    FROM (SELECT {_ABSENT_FEATURE}) LEFT JOIN scores USING (absent_feature) GROUP BY ALL)"""

_FROM_SERIES_RUNS = "FROM runs r WHERE r.store_id = s.store_id AND r.sku_id = s.sku_id"

STOCKOUT_FORECAST_BIAS = f"""
WITH runs AS ({STOCKOUT_RUNS})
SELECT stockout_before, stockout_after, count(*) AS n_rows, {build_wmape_and_bias_sql()}
FROM (SELECT *, EXISTS ({_FROM_SERIES_RUNS} AND start_ds <= ds AND end_ds >= ds - 6) AS stockout_before,
                EXISTS ({_FROM_SERIES_RUNS} AND start_ds <= ds + 7 AND end_ds > ds) AS stockout_after
      FROM ({build_scoring_sql(FORWARD_FRAMES)}) s)
GROUP BY ALL"""

FEATURE_CONVENTION_GAP = f"""
WITH measures AS (SELECT unnest(['units_ma_7', 'units_ma_28', 'week_of_year', 'yhat']) AS measure),
gaps AS (
    UNPIVOT (
        SELECT w.units_ma_7 - o.units_ma_7 AS units_ma_7, w.units_ma_28 - o.units_ma_28 AS units_ma_28,
               w.week_of_year - o.week_of_year AS week_of_year, w.yhat - o.yhat AS yhat
        FROM ({build_scoring_sql(FEATURES)}) w JOIN ({build_scoring_sql(OFFLINE_FEATURES)}) o USING (store_id, sku_id, ds))
    ON COLUMNS(*) INTO NAME measure VALUE gap)
SELECT measure, count(gap) AS n_pairs, count(*) FILTER (abs(gap) > 1e-9) AS n_different,
       avg(abs(gap)) AS mean_abs_gap, max(abs(gap)) AS max_abs_gap
FROM measures LEFT JOIN gaps USING (measure) GROUP BY measure"""

LABEL_LEAKAGE_AUDIT = f"""
WITH placeholder AS MATERIALIZED ({PLACEHOLDER_FRAMES}), forward AS MATERIALIZED ({FORWARD_FRAMES}),
pairs AS (
    SELECT unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_VECTOR}) AS x, y_units_h7 AS past, ahead
    FROM placeholder JOIN (SELECT store_id, sku_id, ds, y_units_h7 AS ahead FROM forward) USING (store_id, sku_id, ds))
SELECT feature, count(x) AS n_rows, nullif(corr(x, past), {NAN}) AS corr_placeholder,
       nullif(corr(x, ahead), {NAN}) AS corr_forward
FROM (SELECT unnest({FEATURE_NAMES}) AS feature) LEFT JOIN pairs USING (feature) GROUP BY feature"""

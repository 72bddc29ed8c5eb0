"""DuckDB SQL for the exploration queries with exact, deterministic results."""

from shelfcast.queries.snapshot_sql import (
    SERIES_WINDOW,
    FEATURES,
    HAS_IDS,
    OBSERVED,
    PANEL,
    PLACEHOLDER_FRAMES,
)

RECENT_UNITS_ROLLUP = (
    f"SELECT store_id, sku_id, ds, units FROM ({PANEL}) WHERE ds >= '2025-01-01'"
)

TOTAL_UNITS_BY_DAY = (
    f"SELECT ds, sum(units) AS units FROM ({RECENT_UNITS_ROLLUP}) GROUP BY ds"
)

_STAGE_AGGREGATES = "count(*) AS n_rows, count(DISTINCT (store_id, sku_id)) AS n_series, min(ds) AS first_ds, max(ds) AS last_ds"

PANEL_COUNTS = f"""
WITH frames AS ({PLACEHOLDER_FRAMES})
SELECT *, if(stage IN ('train', 'holdout'), (SELECT max(ds) - 28 FROM frames), NULL) AS cutoff FROM (
    SELECT 'raw' AS stage, {_STAGE_AGGREGATES} FROM (SELECT *, sale_date::DATE AS ds FROM pos_daily)
    UNION ALL SELECT 'daily', {_STAGE_AGGREGATES} FROM ({PANEL})
    UNION ALL SELECT 'features', {_STAGE_AGGREGATES} FROM ({FEATURES})
    UNION ALL SELECT 'train', {_STAGE_AGGREGATES} FROM frames WHERE split = 'train'
    UNION ALL SELECT 'holdout', {_STAGE_AGGREGATES} FROM frames WHERE split = 'holdout')"""

POS_QUALITY_PROFILE = """
SELECT store_id, count(*) AS n_rows,
       n_rows - count(DISTINCT (sku_id, sale_date, units_sold, unit_price, promo_flag)) AS repeated_rows,
       n_rows - count(sku_id) AS null_sku, n_rows - count(sale_date) AS null_date,
       n_rows - count(units_sold) AS null_units, n_rows - count(unit_price) AS null_price,
       n_rows - count(promo_flag) AS null_promo, count(*) FILTER (units_sold < 0) AS negative_units,
       count(*) FILTER (sale_date >= '2025-07-01') AS future_rows,
       count(*) FILTER (loaded_at::DATE - sale_date::DATE >= 2) AS late_rows
FROM pos_daily GROUP BY store_id"""

SALES_ARRIVAL_CURVE = """
SELECT store_id, days_late, count(*) AS n_rows, max(share) AS share_loaded
FROM (SELECT store_id, greatest(loaded_at::DATE - sale_date::DATE, 0)::INT AS days_late,
             cume_dist() OVER (PARTITION BY store_id ORDER BY days_late) AS share
      FROM pos_daily WHERE sale_date::DATE BETWEEN '2023-07-01' AND '2025-06-30')
GROUP BY ALL"""

SERIES_COVERAGE = f"""
SELECT store_id, sku_id, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS n_days,
       last_ds - first_ds + 1 - n_days AS missing_days, coalesce(max(step) - 1, 0)::INT AS longest_gap,
       count(*) FILTER (units = 0) AS zero_days, avg(units) AS mean_units
FROM (SELECT *, ds - lag(ds) OVER ({SERIES_WINDOW}) AS step FROM ({OBSERVED})) GROUP BY store_id, sku_id"""

ASSORTMENT_COVERAGE = f"""
WITH series AS (
    FROM (SELECT store_id, sku_id, sum(units) AS sold FROM ({PANEL}) WHERE {HAS_IDS} GROUP BY ALL)
    LEFT JOIN (SELECT store_id, sku_id, count(*) AS n FROM ({FEATURES}) GROUP BY ALL) USING (store_id, sku_id))
SELECT grain, member_id, count(*) AS n_series, count(n) AS model_series, count(*) FILTER (n >= 180) AS baseline_series,
       coalesce(sum(sold), 0) AS units, coalesce(sum(sold) FILTER (n > 0), 0) AS model_units,
       coalesce(sum(sold) FILTER (n >= 180), 0) AS baseline_units
FROM (SELECT 'store' AS grain, store_id AS member_id, * FROM series UNION ALL SELECT 'sku', sku_id, * FROM series)
GROUP BY ALL"""

_WITH_SERIES_MEAN = f"SELECT *, avg(units) OVER (PARTITION BY store_id, sku_id) AS usual FROM ({OBSERVED})"

WEEKLY_SEASONALITY = f"""
SELECT store_id, sku_id, (dayofweek(ds) + 1)::INT AS dow, count(*) AS n_days, avg(units) AS mean_units,
       avg(units) / nullif(max(usual), 0) AS seasonal_index
FROM ({_WITH_SERIES_MEAN}) GROUP BY ALL"""

YEARLY_SEASONALITY = f"""
SELECT sku_id, month(ds)::INT AS month_of_year, count(*) AS series_days, sum(units) AS units,
       sum(usual) AS usual_units, if(sum(usual) > 1e-9, sum(units) / sum(usual), NULL) AS seasonal_index
FROM ({_WITH_SERIES_MEAN}) GROUP BY ALL"""

LAG_AUTOCORRELATION = f"""
WITH days AS (
    SELECT *, row_number() OVER ({SERIES_WINDOW}) AS t FROM ({OBSERVED})
    QUALIFY count(*) OVER (PARTITION BY store_id, sku_id) > 28)
SELECT store_id, sku_id, (a.t - b.t)::INT AS lag_rows, count(*) AS n_pairs,
       if(min(a.units) < max(a.units) AND min(b.units) < max(b.units), corr(a.units, b.units), NULL) AS autocorrelation
FROM days a JOIN days b USING (store_id, sku_id) WHERE a.t - b.t BETWEEN 1 AND 28 GROUP BY ALL"""

DEMAND_OUTLIERS = f"""
SELECT *, median(abs(units - median_units)) OVER (PARTITION BY store_id, sku_id) AS mad,
       (units - median_units) / greatest(mad, 1) AS score
FROM (SELECT store_id, sku_id, ds, units, median(units) OVER (PARTITION BY store_id, sku_id) AS median_units
      FROM ({OBSERVED}))
QUALIFY abs(score) > 6"""

STOCKOUT_RUNS = f"""
WITH observed AS ({OBSERVED}),
runs AS (
    SELECT store_id, sku_id, min(ds) AS start_ds, max(ds) AS end_ds, count(*)::INT AS n_days
    FROM (SELECT *, ds - (row_number() OVER ({SERIES_WINDOW}))::INT AS island FROM observed WHERE units = 0)
    GROUP BY store_id, sku_id, island HAVING count(*) >= 3)
SELECT *, prior_mean * n_days AS lost_units
FROM (SELECT runs.*, avg(units) AS prior_mean FROM runs JOIN observed USING (store_id, sku_id)
      WHERE ds BETWEEN start_ds - 28 AND start_ds - 1 GROUP BY ALL)
WHERE prior_mean >= 2"""

STOCKOUT_DAYS = f"""
SELECT store_id, sku_id, start_ds, unnest(generate_series(start_ds, end_ds, INTERVAL 1 DAY))::DATE AS ds
FROM ({STOCKOUT_RUNS})"""

HOLIDAY_LIFT = f"""
WITH days AS (FROM ({OBSERVED}) LEFT JOIN us_holidays USING (ds)),
compared AS (
    SELECT store_id, sku_id, h.ds, h.holiday, h.units, avg(near.units) AS usual
    FROM days h JOIN days near USING (store_id, sku_id)
    WHERE h.holiday IS NOT NULL AND near.holiday IS NULL AND abs(near.ds - h.ds) = 7 GROUP BY ALL)
SELECT sku_id, holiday, count(*) AS series_days, sum(units) AS units, sum(usual) AS usual_units,
       if(sum(usual) > 0, sum(units) / sum(usual), NULL) AS lift
FROM compared GROUP BY ALL"""

PROMO_LIFT = f"""
WITH kinds AS (
    SELECT store_id, sku_id, sign(promo_touches) AS kind, count(*) AS n, avg(units) AS units, avg(avg_price) AS price
    FROM ({OBSERVED}) GROUP BY ALL)
SELECT store_id, sku_id, p.n AS promo_days, r.n AS regular_days, p.units AS promo_units, r.units AS regular_units,
       if(r.units > 0, p.units / r.units, NULL) AS lift, if(r.price > 0, p.price / r.price, NULL) AS price_ratio
FROM kinds p JOIN kinds r USING (store_id, sku_id) WHERE p.kind = 1 AND r.kind = 0"""

_INDEX_STEPS = ", ".join(
    f"""
level_{step} AS MATERIALIZED (
    SELECT store_id, sku_id, coalesce(sum(units) / nullif(sum(factor), 0), 0) AS factor
    FROM sales JOIN index_{step} USING (ds) GROUP BY ALL),
index_{step + 1} AS MATERIALIZED (
    SELECT ds, coalesce(sum(units) / nullif(sum(factor), 0), 0) AS factor
    FROM sales JOIN level_{step} USING (store_id, sku_id) GROUP BY ALL)"""
    for step in range(10)
)

CHAIN_DEMAND_INDEX = f"""
WITH sales AS MATERIALIZED ({OBSERVED} AND units >= 0),
index_0 AS (SELECT DISTINCT ds, 1::DOUBLE AS factor FROM sales), {_INDEX_STEPS}
SELECT ds, count(*) AS n_series, sum(units) AS units,
       coalesce(max(factor) / nullif((SELECT avg(factor) FROM index_10), 0), 0) AS demand_index
FROM sales JOIN index_10 USING (ds) GROUP BY ds"""

"""DuckDB reference SQL for the baseline forecast table."""

from shelfcast.queries.snapshot_sql import LATEST_FORECASTS

FORECAST_TABLE_UPSERT = f"""
FROM ({LATEST_FORECASTS})
JOIN (SELECT store_id, sku_id, ds, count(DISTINCT issued_at) AS n_runs FROM past_forecasts GROUP BY ALL)
USING (store_id, sku_id, ds)"""

"""DuckDB SQL for the panel, feature, label and frame queries."""

from shelfcast.queries.exploration_sql import STOCKOUT_DAYS
from shelfcast.queries.snapshot_sql import (
    SERIES_WINDOW,
    FEATURES,
    FORWARD_FRAMES,
    HAS_IDS,
    OBSERVED,
    OFFLINE_FEATURES,
    PANEL,
    PLACEHOLDER_FRAMES,
    panel,
    drop_warmup_rows,
    with_features,
)
from shelfcast.schema import MODEL_FEATURES

DAILY_ROLLUP = PANEL
FEATURE_TABLE_BUILD = FEATURES
FEATURE_TABLE_OFFLINE = OFFLINE_FEATURES
TRAINING_FRAMES = PLACEHOLDER_FRAMES
TRAINING_FRAMES_FORWARD = FORWARD_FRAMES

SERIES_DATE_GRID = f"""
WITH observed AS ({OBSERVED}),
grid AS (
    SELECT store_id, sku_id, unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds
    FROM observed GROUP BY store_id, sku_id)
SELECT store_id, sku_id, ds, units, units IS NOT NULL AS observed
FROM grid LEFT JOIN observed USING (store_id, sku_id, ds)"""

SERIES_SORTED_EXPORT = f"""
SELECT *, row_number() OVER (ORDER BY store_id NULLS LAST, sku_id NULLS LAST, ds) AS row_no,
       (row_number() OVER ({SERIES_WINDOW}))::INT AS series_row_no
FROM ({PANEL})"""

FEATURE_QUERY_BACKFILL = drop_warmup_rows(
    with_features(
        panel(
            "(FROM pos_daily WHERE loaded_at < '2025-01-01 06:00:00')",
            as_of="2024-12-31",
        )
    )
)

FORWARD_LABEL_TABLE = f"""
SELECT store_id, sku_id, ds, sum(units) OVER ({SERIES_WINDOW} ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) AS y_units_h7
FROM ({FEATURES})"""

_COMPLETE_LABELS = ", ".join(
    f"if(list_count(ahead[:{horizon}]) = {horizon}, list_sum(ahead[:{horizon}]), NULL) AS y_units_h{horizon}"
    for horizon in (1, 7, 14, 28)
)

MULTI_HORIZON_LABELS = f"""
SELECT store_id, sku_id, ds, {_COMPLETE_LABELS}
FROM (SELECT *, list(units) OVER ({SERIES_WINDOW} ROWS BETWEEN 1 FOLLOWING AND 28 FOLLOWING) AS ahead FROM ({FEATURES}))"""

FRAME_VALIDATION = f"""
SELECT *, coalesce(missing_targets = 0, false) AS is_valid FROM (
    SELECT 'unlabelled' AS frame, count(*) AS n_rows, 'y_units_h7' AS missing_columns, NULL AS missing_targets
    FROM ({FEATURES})
    UNION ALL SELECT 'forward', count(*), '', count(*) - count(y_units_h7) FROM ({FORWARD_LABEL_TABLE})
    UNION ALL SELECT 'training', count(*), '', count(*) - count(y_units_h7) FROM ({PLACEHOLDER_FRAMES}))"""

STOCKOUT_MASKED_FEATURES = f"""
WITH flagged AS (
    SELECT *, start_ds IS NOT NULL AS in_stockout, if(in_stockout, NULL, units) AS masked
    FROM ({with_features(PANEL)}) LEFT JOIN ({STOCKOUT_DAYS}) USING (store_id, sku_id, ds) WHERE {HAS_IDS})
SELECT store_id, sku_id, ds, in_stockout, units_ma_7, units_ma_28,
       avg(masked) OVER ({SERIES_WINDOW} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS masked_ma_7,
       avg(masked) OVER ({SERIES_WINDOW} ROWS BETWEEN 27 PRECEDING AND 1 PRECEDING) AS masked_ma_28
FROM flagged QUALIFY units_lag_28 IS NOT NULL"""

DAILY_ROLLUP_UPSERT = panel(
    "(SELECT *, (loaded_at >= '2025-06-17')::INT + (loaded_at >= '2025-06-24')::INT AS load_no FROM pos_daily)",
    extra="min(load_no) AS first_load, max(load_no) AS last_load",
)

_JOIN_CONDITION = "o.store_id IS NOT DISTINCT FROM n.store_id AND o.sku_id IS NOT DISTINCT FROM n.sku_id AND o.ds = n.ds"
_VALUE_CHANGED = " OR ".join(
    f"abs(o.{column} - n.{column}) > 1e-9 OR (o.{column} IS NULL) <> (n.{column} IS NULL)"
    for column in ("units", *MODEL_FEATURES)
)

FEATURE_TABLE_REFRESH = f"""
WITH o AS ({drop_warmup_rows(with_features(panel("(FROM pos_daily WHERE loaded_at < '2025-06-24')")))}), n AS ({FEATURES})
SELECT n.*, 'insert' AS change_type FROM n ANTI JOIN o ON {_JOIN_CONDITION}
UNION ALL SELECT o.*, 'delete' FROM o ANTI JOIN n ON {_JOIN_CONDITION}
UNION ALL SELECT n.*, 'update' FROM n JOIN o ON {_JOIN_CONDITION} WHERE {_VALUE_CHANGED}"""

"""DuckDB SQL for the base datasets shared by most queries. Each table is exposed as a view of the same name."""

from shelfcast.schema import MODEL_FEATURES

NAN = "'NaN'::DOUBLE"
HAS_IDS = "store_id IS NOT NULL AND sku_id IS NOT NULL"
SERIES_WINDOW = "PARTITION BY store_id, sku_id ORDER BY ds"
FEATURE_NAMES = str(MODEL_FEATURES)
FEATURE_VECTOR = f"[{', '.join(MODEL_FEATURES)}]::DOUBLE[]"


def panel(
    sales_sql: str = "pos_daily", as_of: str = "2025-06-30", extra: str = ""
) -> str:
    """Build SQL for the daily rollup, with optional extra aggregates."""
    return f"""
    SELECT store_id, sku_id, sale_date::DATE AS ds, sum(units_sold) AS units, avg(unit_price) AS avg_price,
           sum(promo_flag)::BIGINT AS promo_touches, {extra}
    FROM {sales_sql} WHERE sale_date::DATE BETWEEN DATE '{as_of}' - 730 AND DATE '{as_of}' GROUP BY ALL"""


def with_features(
    panel_sql: str,
    window_sizes: tuple[int, int] = (6, 27),
    week_sql: str = "strftime(ds, '%U')",
) -> str:
    """Build SQL adding lag, moving-average and calendar features to every panel row."""
    return f"""
    SELECT *, lag(units, 1) OVER w AS units_lag_1, lag(units, 7) OVER w AS units_lag_7,
           lag(units, 14) OVER w AS units_lag_14, lag(units, 28) OVER w AS units_lag_28,
           avg(units) OVER (w ROWS BETWEEN {window_sizes[0]} PRECEDING AND 1 PRECEDING) AS units_ma_7,
           avg(units) OVER (w ROWS BETWEEN {window_sizes[1]} PRECEDING AND 1 PRECEDING) AS units_ma_28,
           (dayofweek(ds) + 1)::INT AS dow, {week_sql}::INT AS week_of_year, month(ds)::INT AS month_of_year,
           (isodow(ds) > 5)::INT AS is_weekend
    FROM ({panel_sql}) WINDOW w AS ({SERIES_WINDOW})"""


def drop_warmup_rows(source_sql: str) -> str:
    """Build SQL keeping only rows with a non-null 28-row lag."""
    return f"SELECT * FROM ({source_sql}) WHERE units_lag_28 IS NOT NULL"


PANEL = panel()
OBSERVED = f"SELECT * FROM ({PANEL}) WHERE {HAS_IDS} AND units IS NOT NULL"
FEATURES = drop_warmup_rows(with_features(PANEL))
OFFLINE_FEATURES = (
    f"{drop_warmup_rows(with_features(PANEL, (7, 28), 'weekofyear(ds)'))} AND {HAS_IDS}"
)


def _build_training_frames_sql(offsets: range, first_row: int) -> str:
    label_sql = " + ".join(f"lead(units, {offset}) OVER w" for offset in offsets)
    return f"""
    SELECT *, if(ds <= max(ds) OVER () - 28, 'train', 'holdout') AS split
    FROM (SELECT *, if(row_number() OVER w >= {first_row}, {label_sql}, NULL) AS y_units_h7
          FROM ({FEATURES}) WHERE {HAS_IDS} WINDOW w AS ({SERIES_WINDOW}))
    WHERE y_units_h7 IS NOT NULL"""


PLACEHOLDER_FRAMES = _build_training_frames_sql(range(-5, 2), first_row=7)
FORWARD_FRAMES = _build_training_frames_sql(range(1, 8), first_row=1)

LATEST_FORECASTS = """
    SELECT * FROM past_forecasts
    QUALIFY row_number() OVER (PARTITION BY store_id, sku_id, ds ORDER BY issued_at DESC) = 1"""

VERSIONS = "SELECT * FROM saved_models WHERE display_name = 'weekly_demand' AND model_version IS NOT NULL"
LATEST_MODEL = f"{VERSIONS} ORDER BY model_version DESC, model_id DESC LIMIT 1"


def leaves(models_sql: str) -> str:
    """Build SQL traversing each model's trees to find the leaf reached by each row of ``inputs(row_id, vector)``."""
    return f"""
    WITH RECURSIVE nodes AS (SELECT model_id, base_score, unnest(nodes, recursive := true) FROM ({models_sql})),
    walk AS (
        SELECT row_id, model_id, tree, node FROM inputs, nodes WHERE node = 0
        UNION ALL
        SELECT row_id, model_id, tree,
               CASE vector[list_position({FEATURE_NAMES}, feature)] < threshold
                    WHEN true THEN if_less WHEN false THEN if_not_less ELSE if_null END
        FROM walk JOIN nodes USING (model_id, tree, node) JOIN inputs USING (row_id) WHERE feature IS NOT NULL)
    SELECT row_id, model_id, base_score, tree, leaf
    FROM walk JOIN nodes USING (model_id, tree, node) WHERE feature IS NULL"""


def build_scoring_sql(
    source_sql: str, models_sql: str = LATEST_MODEL, vector: str = FEATURE_VECTOR
) -> str:
    """Build SQL scoring each row with each model, adding the model's identifiers and its prediction ``yhat``."""
    return f"""
    WITH inputs AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id, {vector} AS vector FROM ({source_sql})),
    predictions AS (SELECT row_id, model_id, max(base_score) + sum(leaf) AS yhat FROM ({leaves(models_sql)}) GROUP BY ALL)
    SELECT inputs.* EXCLUDE (row_id, vector), model_id, display_name, model_version, yhat
    FROM inputs JOIN predictions USING (row_id) JOIN saved_models USING (model_id)"""


def build_wmape_and_bias_sql(label_col: str = "y_units_h7") -> str:
    """Build SQL aggregates for the WMAPE and bias of ``yhat``."""
    return f"""
    if(sum(abs({label_col})) = 0, {NAN}, sum(abs(yhat - {label_col})) / sum(abs({label_col}))) AS wmape,
    if(sum(abs({label_col})) = 0, {NAN}, sum(yhat - {label_col}) / sum(abs({label_col}))) AS bias"""


def build_error_metrics_sql(label_col: str = "y_units_h7") -> str:
    """Build SQL aggregates for the MAE, RMSE, MAPE, WMAPE and bias of ``yhat``."""
    return f"""
    avg(abs(yhat - {label_col})) AS mae, sqrt(avg((yhat - {label_col}) ** 2)) AS rmse,
    avg(abs(yhat - {label_col}) / greatest(abs({label_col}), 1)) AS mape, {build_wmape_and_bias_sql(label_col)}"""

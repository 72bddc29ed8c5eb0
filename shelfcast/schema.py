"""Column names, table schemas and defaults shared by all jobs."""

SERIES_KEYS = ["store_id", "sku_id"]
SERIES_DAY_KEYS = [*SERIES_KEYS, "ds"]

# The label column has this name regardless of the forecast horizon.
LABEL = "y_units_h7"

# Input features for all tree models, in feature vector order.
MODEL_FEATURES = [
    "units_lag_1",
    "units_lag_7",
    "units_lag_14",
    "units_lag_28",
    "units_ma_7",
    "units_ma_28",
    "avg_price",
    "promo_touches",
    "dow",
    "week_of_year",
    "month_of_year",
    "is_weekend",
]

LOOKBACK_DAYS = 730
HORIZON = 7
HOLDOUT_DAYS = 28
MIN_HISTORY = 180
WMAPE_THRESHOLD = 0.35
MODEL_NAME = "weekly_demand"

# An ordered mapping of column names to Spark SQL types.
Schema = dict[str, str]

SALES_SCHEMA: Schema = {
    "store_id": "string",
    "sku_id": "string",
    "sale_date": "timestamp_ntz",
    "units_sold": "double",
    "unit_price": "double",
    "promo_flag": "int",
}

LOADED_SALES_SCHEMA: Schema = {**SALES_SCHEMA, "loaded_at": "timestamp_ntz"}

SERIES_DAY_SCHEMA: Schema = {"store_id": "string", "sku_id": "string", "ds": "date"}

PANEL_SCHEMA: Schema = {
    **SERIES_DAY_SCHEMA,
    "units": "double",
    "avg_price": "double",
    "promo_touches": "bigint",
}

FEATURE_TABLE_SCHEMA: Schema = {
    **PANEL_SCHEMA,
    "units_lag_1": "double",
    "units_lag_7": "double",
    "units_lag_14": "double",
    "units_lag_28": "double",
    "units_ma_7": "double",
    "units_ma_28": "double",
    "dow": "int",
    "week_of_year": "int",
    "month_of_year": "int",
    "is_weekend": "int",
}

FORECAST_RUNS_SCHEMA: Schema = {
    **SERIES_DAY_SCHEMA,
    "yhat": "double",
    "yhat_lower": "double",
    "yhat_upper": "double",
    "issued_at": "timestamp_ntz",
}

REQUEST_LOG_SCHEMA: Schema = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "body": "string",
}

HOLIDAYS_SCHEMA: Schema = {"ds": "date", "holiday": "string"}

MODELS_SCHEMA: Schema = {
    "model_id": "bigint",
    "display_name": "string",
    "model_version": "int",
    "is_default": "boolean",
    "created_at": "timestamp_ntz",
    "params": "string",
    "base_score": "double",
    "nodes": (
        "array<struct<tree: int, node: int, feature: string, threshold: double,"
        " if_less: int, if_not_less: int, if_null: int, leaf: double>>"
    ),
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())

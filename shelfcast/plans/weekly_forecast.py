"""The weekly forecast job and its per-run forecast history."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from shelfcast.functions.calendar import timestamp_ntz_literal
from shelfcast.models.trees import TreeModel
from shelfcast.operators.features import feature_table
from shelfcast.operators.frames import hint_hash_join
from shelfcast.operators.panel import build_partitioned_panel, drop_null_ids
from shelfcast.schema import (
    FEATURE_TABLE_SCHEMA,
    LOADED_SALES_SCHEMA,
    MODEL_FEATURES,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SERIES_DAY_SCHEMA,
    Schema,
)
from shelfcast.sources.sinks import overwrite_parquet
from shelfcast.sources.tables import read_parquet, read_table

HISTORY_SCHEMA: Schema = {
    "as_of": "date",
    **SERIES_DAY_SCHEMA,
    "feature_rows": "bigint",
    "yhat": "double",
}


def _get_latest_features(features: DataFrame) -> DataFrame:
    """Return the latest date, its model features and the total row count for each series.

    Dates are unique within a series, so every ``max_by`` selects the same row. Aggregating columns separately lets
    a task hold one entry per series, whereas aggregating a struct would make Spark sort the task's entire input.
    """
    latest_feature_aggs = (max_by(name, "ds").alias(name) for name in MODEL_FEATURES)
    return features.groupBy(*SERIES_KEYS).agg(
        *latest_feature_aggs, F.max("ds").alias("ds"), count("*").alias("feature_rows")
    )


@dataclass(frozen=True)
class WeeklyForecast:
    """Stores the latest run's feature table in ``root/features`` and every run's forecasts in ``root/history``."""

    spark: SparkSession
    root: str
    model: TreeModel

    def run(self, source: str, as_of: date, loaded_before: datetime) -> None:
        """Rebuild features from sales loaded before the cutoff, and forecast the week after each series' latest row.

        Each run overwrites only its own ``as_of`` history partition, so it is safe to rerun or restart.
        """
        sales = read_table(self.spark, source, LOADED_SALES_SCHEMA).filter(
            col("loaded_at") < timestamp_ntz_literal(loaded_before)
        )
        features = overwrite_parquet(
            feature_table(build_partitioned_panel(sales, as_of)),
            f"{self.root}/features",
        )
        scored = _get_latest_features(drop_null_ids(features)).withColumn(
            "yhat", self.model.predict()
        )
        overwrite_parquet(
            scored.select(*SERIES_DAY_KEYS, "feature_rows", "yhat"),
            f"{self.root}/history/as_of={as_of}",
        )

    def history(self) -> DataFrame:
        """Read the forecasts from all runs."""
        return read_parquet(self.spark, f"{self.root}/history", HISTORY_SCHEMA).select(
            *HISTORY_SCHEMA
        )

    def revisions(self) -> DataFrame:
        """Return the history with ``revised_yhat``, rescored from the latest run's features where available."""
        features = read_parquet(
            self.spark, f"{self.root}/features", FEATURE_TABLE_SCHEMA
        )
        origin_features = features.join(
            hint_hash_join(self.history().select(*SERIES_DAY_KEYS)),
            SERIES_DAY_KEYS,
            "left_semi",
        )
        revised = origin_features.select(
            *SERIES_DAY_KEYS, self.model.predict().alias("revised_yhat")
        )
        return (
            self.history()
            .join(revised, SERIES_DAY_KEYS, "left")
            .select(*HISTORY_SCHEMA, "revised_yhat")
        )

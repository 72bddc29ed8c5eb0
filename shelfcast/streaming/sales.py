"""Streaming jobs that update the panel, latest forecasts and forecast errors from sales arriving in any order."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, lit, when

from shelfcast.models.trees import TreeModel
from shelfcast.operators import panel
from shelfcast.operators.features import (
    features_from_history,
    is_warmed_up,
    get_recent_history,
)
from shelfcast.operators.frames import overlay
from shelfcast.operators.monitoring import compute_daily_store_errors
from shelfcast.plans.incremental import StoredPanel
from shelfcast.schema import (
    FEATURE_TABLE_SCHEMA,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SERIES_DAY_SCHEMA,
    WMAPE_THRESHOLD,
    Schema,
    to_ddl,
)
from shelfcast.sources.batch_log import BatchLog
from shelfcast.sources.merged_table import MergedTable, month_partition
from shelfcast.sources.sinks import overwrite_parquet
from shelfcast.streaming.runner import StreamJob

STORE_DAY_KEYS = ["store_id", "ds"]

LIVE_FORECAST_SCHEMA: Schema = {
    **FEATURE_TABLE_SCHEMA,
    "yhat": "double",
    "history": f"array<struct<ds date, {to_ddl(panel.TOTALS_SCHEMA)}>>",
}
MATCHED_FORECAST_SCHEMA: Schema = {
    **SERIES_DAY_SCHEMA,
    "units": "double",
    "yhat": "double",
}
STORE_ERRORS_SCHEMA: Schema = {
    "store_id": "string",
    "ds": "date",
    "n_series": "bigint",
    "units": "double",
    "abs_error": "double",
    "wmape": "double",
    "alert": "boolean",
}


class LivePanelJob(StreamJob):
    """Maintains the daily panel in ``root/panel``, merging each micro-batch as one incremental load."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        StoredPanel(batch_df.sparkSession, f"{self.root}/panel").merge(
            batch_df, batch_id
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return StoredPanel(spark, f"{self.root}/panel").read("n_rows")


@dataclass(frozen=True)
class LiveForecastJob(StreamJob):
    """Maintains one row per series in ``root/current`` with its latest features and forecast.

    Each row also stores the series' 29 most recent daily totals. Days are only ever added, so a day evicted from
    this window is never needed again. The state is therefore bounded, and results stay exact for late data. Each
    batch upserts only the series that it has sales for.
    """

    model: TreeModel

    def _current(self, spark: SparkSession) -> BatchLog:
        table = MergedTable(
            spark,
            f"{self.root}/current",
            {**LIVE_FORECAST_SCHEMA, "batch": "int"},
            lit(0),
        )
        return BatchLog(table, partial(overlay, key=SERIES_KEYS), compact_every=8)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        forecast_log = self._current(batch_df.sparkSession)
        forecast_log.recover()
        totals_df = overwrite_parquet(
            panel.aggregate_daily_totals(panel.drop_null_ids(batch_df)),
            f"{self.root}/incoming",
        )
        existing_df = forecast_log.combine(
            *(
                df.join(totals_df, SERIES_KEYS, "left_semi")
                for df in forecast_log.parts()
            )
        )
        all_totals_df = existing_df.select(*SERIES_KEYS, inline("history")).unionByName(
            totals_df
        )
        history_df = get_recent_history(
            panel.merge_totals(panel.partition_for_series_windows(all_totals_df)),
            *panel.TOTALS_SCHEMA,
        )
        latest_df = history_df.withColumn("newest", col("history")[0]).select(
            *SERIES_KEYS, "newest.*", "history"
        )
        features_df = panel.panel_from_totals(latest_df, "history").withColumns(
            features_from_history(latest_df.history.units)
        )
        scored_df = features_df.withColumns(
            {"yhat": when(is_warmed_up(), self.model.predict()), "batch": lit(batch_id)}
        )
        forecast_log.append(scored_df, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._current(spark).read().drop("history", "batch")


def _merge_units(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.unionByName(new)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(F.sum("units").alias("units"), F.max("yhat").alias("yhat"))
    )


@dataclass(frozen=True)
class ForecastErrorJob(StreamJob):
    """Maintains each store's daily error in ``root/errors`` against a fixed ``forecast`` with one row per series and day.

    Absolute error is not additive across batches, so ``root/matched`` stores running unit totals for each series-day
    that has a forecast. Errors are recomputed from those totals for the stores and days affected by each batch.
    """

    forecast: DataFrame
    threshold: float = WMAPE_THRESHOLD

    def _errors(self, spark: SparkSession) -> BatchLog:
        table = MergedTable(
            spark,
            f"{self.root}/errors",
            {**STORE_ERRORS_SCHEMA, "batch": "int"},
            month_partition("ds"),
        )
        return BatchLog(table, partial(overlay, key=STORE_DAY_KEYS))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        matched_df = (
            panel.filter_observed_units(panel.aggregate_daily_totals(batch_df))
            .join(self.forecast, SERIES_DAY_KEYS)
            .select(*MATCHED_FORECAST_SCHEMA)
        )
        matched_df = overwrite_parquet(matched_df, f"{self.root}/incoming")
        matched_log = BatchLog(
            MergedTable(
                spark,
                f"{self.root}/matched",
                MATCHED_FORECAST_SCHEMA,
                month_partition("ds"),
            ),
            _merge_units,
        )
        matched_log.append(matched_df, batch_id)

        months, days = matched_df.agg(
            collect_set(month_partition("ds")), collect_set("ds")
        ).first()
        affected_keys_df = matched_df.select(*STORE_DAY_KEYS).distinct()
        affected_dfs = (
            df.filter(col("ds").isin(days)).join(
                affected_keys_df, STORE_DAY_KEYS, "semi"
            )
            for df in matched_log.parts(months)
        )
        errors_df = compute_daily_store_errors(
            _merge_units(*affected_dfs), self.threshold
        )
        self._errors(spark).append(
            errors_df.withColumn("batch", lit(batch_id)), batch_id
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._errors(spark).read().drop("batch")

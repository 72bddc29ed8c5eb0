"""Access to the project's Parquet tables and the base DataFrames shared by most queries."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schema
from shelfcast.functions.request_body import BATCH, SINGLE
from shelfcast.models.registry import latest_model
from shelfcast.models.trees import TreeModel
from shelfcast.operators.features import feature_table
from shelfcast.operators.frames import union_with_source
from shelfcast.operators.labels import Label, labelled
from shelfcast.operators.panel import (
    build_daily_panel,
    build_partitioned_panel,
    filter_observed_units,
)
from shelfcast.operators.splits import Split, extract_holdout, split_by_date
from shelfcast.plans.feature_jobs import build_features
from shelfcast.sources.staging import make_scratch_folder, stage
from shelfcast.sources.tables import read_stream, read_table

# Default ``as_of``: the last sale date that a query covers.
AS_OF = date(2025, 6, 30)

REQUEST_LOGS = {SINGLE: "predict_requests", BATCH: "batch_requests"}


@dataclass(frozen=True)
class Snapshot:
    """The tables in ``data_dir`` as of a given date, plus the query's output directory."""

    spark: SparkSession
    data_dir: str
    as_of: date = AS_OF
    output_dir: str | None = None

    def _path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    @cached_property
    def _output_root(self) -> str:
        return self.output_dir or make_scratch_folder(self.spark, "output")

    def output(self, name: str) -> str:
        """Return the path of the named query output."""
        return f"{self._output_root}/{name}"

    @property
    def sales_path(self) -> str:
        return self._path("pos_daily")

    def sales(self) -> DataFrame:
        return read_table(self.spark, self.sales_path, schema.LOADED_SALES_SCHEMA)

    def forecasts(self) -> DataFrame:
        return read_table(
            self.spark, self._path("past_forecasts"), schema.FORECAST_RUNS_SCHEMA
        )

    def holidays(self) -> DataFrame:
        return read_table(self.spark, self._path("us_holidays"), schema.HOLIDAYS_SCHEMA)

    def models(self) -> DataFrame:
        return read_table(self.spark, self._path("saved_models"), schema.MODELS_SCHEMA)

    def requests(self, *routes: str) -> DataFrame:
        """Union the request logs of the given routes."""
        logs = {
            route: read_table(
                self.spark, self._path(REQUEST_LOGS[route]), schema.REQUEST_LOG_SCHEMA
            )
            for route in routes
        }
        return union_with_source(logs, "route")

    def request_stream(self, *routes: str) -> DataFrame:
        """Union the request logs of the given routes into one streaming DataFrame."""
        logs = {
            route: read_stream(
                self.spark, self._path(REQUEST_LOGS[route]), schema.REQUEST_LOG_SCHEMA
            )
            for route in routes
        }
        return union_with_source(logs, "route")

    def sales_stream(self) -> DataFrame:
        """Read sales for all dates as a streaming DataFrame."""
        return read_stream(self.spark, self.sales_path, schema.SALES_SCHEMA)

    def latest_model(self) -> TreeModel:
        return latest_model(self.models())

    def panel(self, lookback_days: int = schema.LOOKBACK_DAYS) -> DataFrame:
        return build_daily_panel(self.sales(), self.as_of, lookback_days)

    def series(self) -> DataFrame:
        """Return the panel partitioned for per-series window functions."""
        return build_partitioned_panel(self.sales(), self.as_of)

    def observed(self) -> DataFrame:
        return filter_observed_units(self.panel())

    def features(self) -> DataFrame:
        return feature_table(self.series())

    def store_features(self) -> str:
        """Write the feature files for a downstream job and return their path."""
        build_features(self.spark, self.sales_path, self.as_of, self.output("features"))
        return self.output("features")

    def labelled(self, label: Label) -> DataFrame:
        return labelled(self.features(), label)

    def holdout(self, label: Label) -> DataFrame:
        return extract_holdout(self.labelled(label))

    def frames(self, label: Label) -> Split:
        """Materialize the model features and label once, then split them by date."""
        labelled_df = self.labelled(label).select(
            "ds", *schema.MODEL_FEATURES, schema.LABEL
        )
        return split_by_date(stage(labelled_df, "frames"))

"""Streaming jobs that score and count requests. The input is a request log with a ``route`` column."""

from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, size

from shelfcast.models.trees import TreeModel
from shelfcast.operators import requests
from shelfcast.schema import Schema
from shelfcast.sources.batch_log import BatchLog
from shelfcast.sources.merged_table import MergedTable, month_partition
from shelfcast.sources.sinks import overwrite_parquet
from shelfcast.streaming.runner import (
    DeduplicatedRequestLog,
    StreamJob,
    get_received_weeks,
)

REQUEST_METADATA_SCHEMA: Schema = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
}
REJECTED_REQUEST_SCHEMA: Schema = {
    **REQUEST_METADATA_SCHEMA,
    "status": "string",
    "body": "string",
}
REQUEST_STATUS_SCHEMA: Schema = {
    "route": "string",
    **REQUEST_METADATA_SCHEMA,
    "status": "string",
    "n_items": "int",
}
TRAFFIC_SCHEMA: Schema = {
    "route": "string",
    "hour_start": "timestamp_ntz",
    **dict.fromkeys(requests.TRAFFIC_COUNT_COLUMNS, "bigint"),
}


@dataclass(frozen=True)
class _ScoringJob(StreamJob):
    """Appends responses to ``root/responses`` and quarantines rejected requests, with their bodies, in ``root/refused``."""

    model: TreeModel
    response: ClassVar[Schema]

    @abstractmethod
    def answer(self, valid_df: DataFrame) -> DataFrame:
        """Score valid requests and return the response rows."""

    @property
    def responses(self) -> DeduplicatedRequestLog:
        return DeduplicatedRequestLog(f"{self.root}/responses", self.response)

    @property
    def refused(self) -> DeduplicatedRequestLog:
        return DeduplicatedRequestLog(f"{self.root}/refused", REJECTED_REQUEST_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = overwrite_parquet(
            requests.decode(batch_df), f"{self.root}/incoming"
        )
        weeks = get_received_weeks(decoded_df)
        self.responses.append(
            self.answer(requests.filter_valid_requests(decoded_df)), batch_id, weeks
        )
        self.refused.append(requests.refused(decoded_df), batch_id, weeks)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.responses.read(spark).select(*self.response)


class SingleScoringJob(_ScoringJob):
    """Produces one response for each valid single request."""

    response = {
        **REQUEST_METADATA_SCHEMA,
        "store_id": "string",
        "sku_id": "string",
        "yhat": "double",
    }

    def answer(self, valid_df: DataFrame) -> DataFrame:
        return requests.score_singles(valid_df, self.model)


class BatchScoringJob(_ScoringJob):
    """Produces one prediction for each item of a valid batch request.

    Each request is stored as a single row with an array of predictions, so it is written atomically.
    """

    response = {**REQUEST_METADATA_SCHEMA, "yhat": "array<double>"}

    def answer(self, valid_df: DataFrame) -> DataFrame:
        return requests.score_batches(valid_df, self.model)

    def read(self, spark: SparkSession) -> DataFrame:
        responses_df = super().read(spark).withColumn("n_items", size("yhat"))
        items_df = responses_df.select(
            "request_id", "n_items", posexplode("yhat").alias("item_no", "yhat")
        )
        return items_df.select("request_id", "item_no", "n_items", "yhat")


def _merge_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in requests.TRAFFIC_COUNT_COLUMNS)
    return stored.unionByName(new).groupBy("route", "hour_start").agg(*sum_exprs)


class HourlyTrafficJob(StreamJob):
    """Maintains hourly request counts by route and status in ``root/hourly``."""

    def _hourly(self, spark: SparkSession) -> BatchLog:
        return BatchLog(
            MergedTable(
                spark,
                f"{self.root}/hourly",
                TRAFFIC_SCHEMA,
                month_partition("hour_start"),
            ),
            _merge_counts,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        weeks = get_received_weeks(batch_df)
        request_log = DeduplicatedRequestLog(f"{self.root}/seen", REQUEST_STATUS_SCHEMA)
        request_log.append(requests.decode(batch_df), batch_id, weeks)
        new_requests_df = request_log.read(spark, weeks).filter(
            col("batch_id") == batch_id
        )
        self._hourly(spark).append(
            requests.aggregate_hourly_traffic(new_requests_df), batch_id
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._hourly(spark).read()

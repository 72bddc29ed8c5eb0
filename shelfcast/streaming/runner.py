"""Base class for the streaming jobs, and a deduplicated request log.

The jobs do not use Spark's state store. Sales and requests can arrive weeks late and must still be processed, which
rules out a watermark, and without one the state would grow into a second copy of the tables. Instead, each micro-batch
is aggregated independently and written as Parquet under its batch ID, so replays after a restart are idempotent.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.calendar import week_start
from shelfcast.schema import Schema, to_ddl
from shelfcast.sources import files
from shelfcast.sources.sinks import overwrite_partitions
from shelfcast.sources.tables import create_summary_frame


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores both its tables and checkpoint under ``root``, as their batch IDs must stay in sync."""

    root: str

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Return the job's current output."""

    def insist_on(self, spark: SparkSession, name: str, value: object) -> None:
        """Persist a setting that the stored state depends on, and raise if a later run uses a different value."""
        path = f"{self.root}/{name}.txt"
        if not files.exists(spark, path):
            files.create_text_file_atomically(spark, path, str(value))
        if (stored_value := files.read_text(spark, path)) != str(value):
            raise ValueError(
                f"{self.root} was started with {name} {stored_value}; use another folder for {value}"
            )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job with a trigger ``interval`` such as ``"5 minutes"``, or ``availableNow`` if omitted."""
        writer = stream_df.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the job's output."""
        self.start(stream_df).awaitTermination()
        return self.read(stream_df.sparkSession)


@dataclass(frozen=True)
class DeduplicatedRequestLog:
    """An append-only Parquet table with one row per request, partitioned by week received and batch ID.

    Duplicates of a request share its ``received_at``, so deduplication scans only that week, however late they arrive.
    """

    folder: str
    schema: Schema

    def read(self, spark: SparkSession, weeks: list[date] | None = None) -> DataFrame:
        """Read the log, including ``week`` and ``batch_id``. If ``weeks`` is given, list and read only those partitions."""
        full_schema = {**self.schema, "week": "date", "batch_id": "bigint"}
        paths = (
            [self.folder]
            if weeks is None
            else [f"{self.folder}/week={week}" for week in weeks]
        )
        if existing_paths := [path for path in paths if files.exists(spark, path)]:
            return (
                spark.read.schema(to_ddl(full_schema))
                .option("basePath", self.folder)
                .parquet(*existing_paths)
            )
        return create_summary_frame(spark, [], full_schema)

    def append(self, df: DataFrame, batch_id: int, weeks: list[date]) -> None:
        """Append requests, deduplicating against earlier batches. ``weeks`` must cover every row in ``df``.

        Replaying a batch overwrites its previous output.
        """
        join_keys = [name for name in ("route", "request_id") if name in self.schema]
        existing_df = self.read(df.sparkSession, weeks).filter(
            col("batch_id") < batch_id
        )
        new_df = df.join(existing_df.select(*join_keys), join_keys, "left_anti")
        output_df = new_df.select(
            *self.schema,
            week_start("received_at").alias("week"),
            lit(batch_id).alias("batch_id"),
        )
        overwrite_partitions(
            output_df.hint("rebalance", "week"),
            self.folder,
            "week",
            "batch_id",
            keep_others=True,
        )


def get_received_weeks(batch_df: DataFrame) -> list[date]:
    """Return the distinct start dates of the weeks in which the batch's requests were received."""
    return batch_df.agg(collect_set(week_start("received_at"))).first()[0]

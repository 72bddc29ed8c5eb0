"""Idempotent writers that overwrite their destination, so reruns never duplicate rows."""

import json
import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files
from shelfcast.sources.tables import is_path


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet folder and read it back. The schema is preserved even if the DataFrame is empty."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(
    df: DataFrame, path: str, *partition_cols: str, keep_others: bool
) -> None:
    """Overwrite the partitions in ``df`` if ``keep_others``, otherwise the whole folder, ignoring the session default."""
    writer = df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    writer.partitionBy(*partition_cols).parquet(path)


def get_output_file_count(spark: SparkSession, at_least: int = 1) -> int:
    """Return the larger of the shuffle partition count and ``at_least``, capped to fit Spark's five-digit file numbers."""
    return min(
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), at_least), 100_000
    )


def overwrite_table(
    df: DataFrame, destination: str, bucket_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a catalog table or Parquet folder and read it back. Bucketing applies only to catalog tables."""
    if is_path(destination):
        return overwrite_parquet(df, destination)
    spark = df.sparkSession
    writer = df.write.mode("overwrite")
    (
        writer.bucketBy(get_output_file_count(spark), *bucket_by)
        if bucket_by
        else writer
    ).saveAsTable(destination)
    return spark.table(destination)


def _non_finite_to_none(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _non_finite_to_none(item) for key, item in value.items()}
    return None if isinstance(value, float) and not math.isfinite(value) else value


def write_json(spark: SparkSession, record: dict[str, Any], path: str) -> None:
    """Write a nested record to a JSON file. NaN and infinity become null because JSON cannot represent them."""
    files.write_text(
        spark, path, json.dumps(_non_finite_to_none(record), default=str) + "\n"
    )

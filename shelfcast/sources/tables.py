"""Batch and streaming readers with explicit schemas."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, expr, floor
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.schema import Schema, to_ddl
from shelfcast.sources import files

MICROS_PER_DAY = 86_400 * 10**6


def is_path(location: str) -> bool:
    """Return whether a location is a path (contains a slash or ends in ``.parquet``) rather than a catalog table."""
    return "/" in location or location.endswith(".parquet")


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read Parquet files with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(schema)).parquet(path)


def _read_parquet_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the schema of Parquet files. Nanosecond timestamps, which Spark does not support, are read as longs."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "PARQUET_TYPE_ILLEGAL":
            raise
    fallback_session = spark.newSession()
    fallback_session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    return fallback_session.read.parquet(path).schema


def _require_columns(source: str, columns: Iterable[str], schema: Schema) -> None:
    """Raise on missing columns, which a Parquet read with an explicit schema would silently fill with nulls."""
    available_cols = {name.lower() for name in columns}
    if missing_cols := [name for name in schema if name not in available_cols]:
        raise ValueError(f"{source} lacks the columns {', '.join(missing_cols)}")


def read_table(spark: SparkSession, source: str, schema: Schema) -> DataFrame:
    """Read Parquet files with ``schema``, or cast a catalog table or view to it. All schema columns must exist."""
    if is_path(source):
        _require_columns(source, _read_parquet_schema(spark, source).names, schema)
        return read_parquet(spark, source, schema)
    _require_columns(source, spark.table(source).columns, schema)
    return spark.table(source).select(
        *(col(name).cast(sql_type) for name, sql_type in schema.items())
    )


def read_daily_frame(spark: SparkSession, source: str) -> DataFrame:
    """Read a feature, training or forecast table, converting ``ds`` to a date independent of the session time zone.

    Other tools store ``ds`` as a timestamp, sometimes with nanosecond precision. Instants are converted in UTC.
    """
    df = (
        spark.read.schema(_read_parquet_schema(spark, source)).parquet(source)
        if is_path(source)
        else spark.table(source)
    )
    micros_expr = {"timestamp": "unix_micros(ds)", "bigint": "ds div 1000"}.get(
        dict(df.dtypes).get("ds")
    )
    if micros_expr is None:
        return df.withColumn("ds", col("ds").cast("date"))
    return df.withColumn(
        "ds", date_from_unix_date(floor(expr(micros_expr) / MICROS_PER_DAY).cast("int"))
    )


def read_stream(
    spark: SparkSession,
    source: str,
    schema: Schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet folder or single file as a stream. Existing files must contain all schema columns."""
    if files.is_file(spark, source) or files.has_entry_with_suffix(
        spark, source, ".parquet"
    ):
        _require_columns(source, _read_parquet_schema(spark, source).names, schema)
    reader = spark.readStream.schema(to_ddl(schema))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files.is_file(spark, source):
        # The file stream source accepts only folders and globs, so use a glob that matches just this file.
        parent, separator, filename = source.rpartition("/")
        source = f"{parent}{separator}{{{filename}}}"
    return reader.parquet(source)


def create_summary_frame(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a small collection of job summary records."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), arrow_schema), to_ddl(schema)
    )


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Materialize a fixed-size summary on the driver so it can be used and returned without recomputation."""
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    )

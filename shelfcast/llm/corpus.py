"""Corpus table schemas and helpers shared by the operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit

from shelfcast.llm.arrays import split_batches
from shelfcast.schema import Schema
from shelfcast.sources.tables import read_parquet, read_table

TABLES: dict[str, Schema] = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

# Metadata columns that do not affect processing. They are read as null if missing from a table.
OPTIONAL_COLUMNS = {"lang", "source", "n_chars", "role"}

# With a few fixed-width columns, this many rows make a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

SLICE_BYTES = 2 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

Kernel = Callable[..., Sequence[pa.Array]]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from a directory of Parquet tables, raising an error if a required column is missing.

    Text data fills Spark's default 64 MB Arrow batch, and each task holds several copies off-heap. This function
    therefore lowers ``BATCH_SETTING`` unless the session already sets it.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    path = f"{data_dir}/{table}.parquet"
    schema = TABLES[table]
    read_table(
        spark,
        path,
        {
            name: sql_type
            for name, sql_type in schema.items()
            if name not in OPTIONAL_COLUMNS
        },
    )
    return read_parquet(spark, path, schema)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame of at most ``max_rows`` fixed-width rows to avoid a shuffle."""
    return broadcast(df) if df.count() <= max_rows else df


def append_computed_columns(
    docs: DataFrame,
    input_cols: Sequence[str],
    output_cols: Schema,
    kernel_factory: Callable[[], Kernel],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Append computed columns without a shuffle, replacing any existing columns with the same names.

    Each task creates one kernel and calls it on ``input_cols`` in slices of about ``slice_bytes`` of text. The first
    input column must be the text.
    """
    names = [name.lower() for name in docs.columns]
    input_indices = [names.index(name) for name in input_cols]
    passthrough_indices = [i for i, name in enumerate(names) if name not in output_cols]
    renamed = docs.toDF(*(f"c{i}" for i in range(len(names))))
    placeholders = [
        lit(None).cast(sql_type).alias(name) for name, sql_type in output_cols.items()
    ]
    schema = renamed.select(
        *(f"c{i}" for i in passthrough_indices), *placeholders
    ).schema

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = kernel_factory()
        for batch in split_batches(batches, input_indices[0], slice_bytes):
            computed = kernel(*(batch.column(i) for i in input_indices))
            yield pa.record_batch(
                [*(batch.column(i) for i in passthrough_indices), *computed],
                names=schema.names,
            )

    return renamed.mapInArrow(apply_kernel, schema).toDF(
        *(docs.columns[i] for i in passthrough_indices), *output_cols
    )

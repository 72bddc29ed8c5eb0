"""Store a corpus as a single stream of token ids, in files of directly addressable codes with a Parquet manifest.

Tasks read and write the files directly through PyArrow file systems. Each task attempt uses unique file names, and
the manifest only lists files from successful attempts, so retries after an executor failure are safe.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from shelfcast.llm import token_file
from shelfcast.llm.arrays import run_bounds, run_start_mask, split_batches
from shelfcast.llm.corpus import select_texts
from shelfcast.llm.tokenizer import Encoder, broadcast_encoder
from shelfcast.sources import files
from shelfcast.sources.staging import stage

SLICE_BYTES = 4 << 20
BATCH_TOKENS = 1 << 20

MANIFEST_SCHEMA = "file string, task int, start bigint, n_tokens bigint, n_docs bigint, first_doc bigint, last_doc bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def _open_folder(uri: str) -> pyarrow.fs.FileSystem:
    file_system, path = pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return pyarrow.fs.SubTreeFileSystem(path, file_system)


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, file_tokens: int
) -> Iterator[list[np.ndarray]]:
    """Yield the document ids, lengths and token ids for each output file. Documents are never split across files."""
    buffer, n_tokens = [], 0
    for batch in split_batches(batches, "text", min(SLICE_BYTES, 2 * file_tokens)):
        token_ids, lengths = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids.astype(np.uint32), np.cumsum(lengths), end_id)
        buffer.append((batch["doc_id"].to_numpy().copy(), lengths + 1, token_ids))
        n_tokens += len(token_ids)
        if n_tokens >= file_tokens:
            chunk, buffer, n_tokens = (
                [np.concatenate(arrays) for arrays in zip(*buffer)],
                [],
                0,
            )
            yield chunk
    if buffer:
        yield [np.concatenate(arrays) for arrays in zip(*buffer)]


def write_tokens(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str | None = None,
    file_tokens: int = 4 << 20,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write the tokens to a new store in ascending ``doc_id`` order.

    Returns the manifest, with one row per ``file`` of about ``file_tokens`` tokens: ``start`` (its offset in the token
    stream), ``n_tokens``, ``n_docs``, ``first_doc`` and ``last_doc``. Raises ``FileExistsError`` if the folder already
    contains a store.

    Rows with a null id cannot be ordered and are dropped. Rows with the same id are all written, sorted by text. Null
    or empty text produces only ``end_id``. Texts are never truncated. Other columns are ignored. Empty input produces
    a store with no token files.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a token store")
    uri = files.make_folder(spark, f"{folder}/tokens")
    get_encoder = broadcast_encoder(spark, tokenizer_file)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for file_idx, (doc_ids, lengths, token_ids) in enumerate(
            _iter_file_chunks(batches, get_encoder(), end_id, file_tokens)
        ):
            file_name = f"{partition_id:07d}-{file_idx:05d}-{uuid.uuid4().hex}.dac"
            with _open_folder(uri).open_output_stream(file_name) as sink:
                sink.writelines(token_file.encode(doc_ids, lengths, token_ids))
            entry = {
                "file": file_name,
                "task": np.int32(partition_id),
                "start": start,
                "n_tokens": len(token_ids),
                "n_docs": len(doc_ids),
            }
            yield pa.RecordBatch.from_pylist(
                [{**entry, "first_doc": doc_ids[0], "last_doc": doc_ids[-1]}]
            )
            start += len(token_ids)

    partitioned = (
        select_texts(docs)
        .filter(col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
    )
    entries = stage(
        partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
            write_partition, MANIFEST_SCHEMA
        ),
        "token-files",
    )
    # There is only one row per task, so the unpartitioned window is small.
    totals = entries.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    totals = totals.select(
        "task",
        (F.sum("total").over(Window.orderBy("task")) - col("total")).alias("before"),
    )
    manifest = entries.join(totals, "task").withColumn(
        "start", col("start") + col("before")
    )
    manifest.drop("task", "before").write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a store. See ``write_tokens`` for its columns."""
    return spark.read.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store as one row per document: ``doc_id``, ``start`` (its stream offset), ``n_tokens`` and ``ids``.

    The ids are packed as little-endian unsigned 32-bit integers, which a data loader can view without copying.
    """
    uri = files.qualify_path(spark, f"{folder}/tokens")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with _open_folder(uri).open_input_file(entry["file"]) as source:
                reader = token_file.TokenFile(source)
                doc_ids, offsets = reader.documents()
                for first_idx, count in zip(
                    *run_bounds(run_start_mask(offsets[:-1] // BATCH_TOKENS))
                ):
                    bounds = offsets[first_idx : first_idx + count + 1]
                    documents = np.split(
                        reader.tokens(bounds[0], bounds[-1]), bounds[1:-1] - bounds[0]
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids[first_idx : first_idx + count],
                            "start": entry["start"] + bounds[:-1],
                            "n_tokens": np.diff(bounds),
                            "ids": pa.array(
                                [token_ids.tobytes() for token_ids in documents],
                                pa.binary(),
                            ),
                        }
                    )

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        read_manifest(spark, folder)
        .repartition(n_partitions)
        .mapInArrow(read_partition, DOCUMENT_SCHEMA)
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token`` at each distinct stream ``position``. Null and out-of-range positions are dropped."""
    uri = files.qualify_path(positions.sparkSession, f"{folder}/tokens")

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = []
            for file_name, rows in groupby(batch.to_pylist(), itemgetter("file")):
                with _open_folder(uri).open_input_file(file_name) as source:
                    reader = token_file.TokenFile(source)
                    tokens += [
                        reader.tokens(row["offset"], row["offset"] + 1).item()
                        for row in rows
                    ]
            yield pa.record_batch(
                {"position": batch["position"], "token": pa.array(tokens, pa.int32())}
            )

    range_bins = expr(
        f"sequence(start div {BATCH_TOKENS}, (start + n_tokens - 1) div {BATCH_TOKENS})"
    )
    manifest = read_manifest(positions.sparkSession, folder).withColumn(
        "stretch", explode(range_bins)
    )
    lookups = positions.select(col("position").cast("bigint")).distinct()
    lookups = lookups.withColumn("stretch", expr(f"position div {BATCH_TOKENS}")).join(
        manifest, "stretch"
    )
    lookups = lookups.withColumn("offset", col("position") - col("start")).filter(
        "offset >= 0 AND offset < n_tokens"
    )
    file_offsets = lookups.select("file", "offset", "position").sortWithinPartitions(
        "position"
    )
    return file_offsets.mapInArrow(fetch_tokens, "position bigint, token int")

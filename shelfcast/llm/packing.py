"""Length-bucketed batching, with bucket boundaries that minimise padding and a token budget per batch."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from shelfcast.functions.numeric import array_literal
from shelfcast.llm.arrays import lengths_to_offsets
from shelfcast.llm.corpus import append_computed_columns, select_texts
from shelfcast.llm.tokenizer import broadcast_encoder
from shelfcast.sources.staging import stage

SLICE_BYTES = 4 << 20


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` ascending bucket boundaries that minimise total padding.

    Each sequence is padded to its bucket's upper boundary. Uses dynamic programming over the distinct lengths,
    breaking ties in favour of the lower boundary.
    """
    lengths = sorted(histogram)
    cum_counts = lengths_to_offsets([histogram[length] for length in lengths])
    # DP state: the minimum padded token count for the ``end`` shortest lengths, and the last bucket's start index.
    cost = cum_counts * [0, *lengths]
    starts = [np.zeros(len(cum_counts), int)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        prev_cost, cost = cost, cost.copy()
        starts.append(np.zeros(len(cum_counts), int))
        for end, length in enumerate(lengths, 1):
            split_costs = (
                prev_cost[:end] + (cum_counts[end] - cum_counts[:end]) * length
            )
            starts[-1][end], cost[end] = split_costs.argmin(), split_costs.min()
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = starts.pop()[end]
    return boundaries[::-1]


def _with_bucket_ranks(chunks: DataFrame) -> DataFrame:
    """Rank each bucket's chunks from 0. Sorting per cell and adding offsets avoids a single-task sort of the bucket."""
    sort_keys = [xxhash64("doc_id", "piece"), "doc_id", "piece", "n_tokens"]
    cell_window = (
        Window.partitionBy("bucket", "cell")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_window = (
        Window.partitionBy("bucket")
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cells = chunks.groupBy("bucket", "cell").agg(F.sum("copies").alias("size"))
    cells = cells.select(
        "bucket",
        "cell",
        zeroifnull(F.sum("size").over(bucket_window)).alias("cell_start"),
    )
    ranked = chunks.withColumn(
        "earlier", zeroifnull(F.sum("copies").over(cell_window))
    ).join(cells, ["bucket", "cell"])
    first_rank = col("cell_start") + col("earlier")
    return ranked.withColumn(
        "rank", explode(sequence(first_rank, first_rank + col("copies") - 1))
    )


def pack_lengths(
    lengths: DataFrame,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    cell_rows: int = 10_000,
) -> DataFrame:
    """Assign sequences, given as ``doc_id`` and ``n_tokens``, to batches.

    Sequences longer than ``max_length`` are split into chunks, so no tokens are lost and the histogram has at most
    ``max_length`` bins. Returns one row per chunk: ``doc_id``, ``piece`` (the chunk index), ``token_start`` (its
    offset in the sequence), ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id`` and ``slot``. All indices are
    zero-based. A batch holds as many padded chunks from one bucket as fit in ``token_budget``; only a bucket's last
    batch can hold fewer. Chunks are ordered by hash, deterministically on any cluster. To avoid skew from large
    buckets, they are ranked in sub-partitions (cells) of about ``cell_rows`` rows.

    Duplicate rows and rows with a null id are packed like any other. Lengths that are null or below 1 produce no
    chunks. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if n_buckets < 1 or not 1 <= max_length <= token_budget:
        raise ValueError(
            "there must be a bucket, and max_length must be between 1 and the token budget"
        )
    sequences = lengths.filter(col("n_tokens") > 0).groupBy(
        "doc_id", col("n_tokens").cast("bigint").alias("total")
    )
    sequences = stage(sequences.agg(count("*").alias("copies")), "sequence-lengths")
    chunks = sequences.withColumn(
        "piece", explode(expr(f"sequence(0, (total - 1) div {max_length})"))
    )
    chunks = chunks.withColumn("token_start", col("piece") * max_length)
    chunks = chunks.withColumn(
        "n_tokens", least(col("total") - col("token_start"), lit(max_length))
    )

    histogram = dict(chunks.groupBy("n_tokens").sum("copies").collect()) or {
        max_length: 1
    }
    boundaries = np.array(optimal_boundaries(histogram, n_buckets))
    bucket_sizes = np.bincount(
        np.searchsorted(boundaries, list(histogram)), list(histogram.values())
    ).astype(np.int64)
    batch_rows = token_budget // boundaries
    bucket_metadata = {
        "padded_length": boundaries,
        "batch_rows": batch_rows,
        "first_batch": lengths_to_offsets(-(-bucket_sizes // batch_rows)),
        "cells": -(-bucket_sizes // cell_rows),
    }
    lookups = {
        name: array_literal(values.tolist(), "bigint")
        for name, values in bucket_metadata.items()
    }
    chunks = chunks.withColumn(
        "bucket",
        size(F.filter(lookups["padded_length"], lambda bound: bound < col("n_tokens"))),
    )
    chunks = chunks.withColumns(
        {name: get(lookup, "bucket") for name, lookup in lookups.items()}
    )
    chunks = chunks.withColumn(
        "cell", pmod(xxhash64("piece", "doc_id", "total"), "cells")
    )
    return _with_bucket_ranks(chunks).select(
        "doc_id",
        "piece",
        "token_start",
        "n_tokens",
        "bucket",
        "padded_length",
        expr("first_batch + rank div batch_rows").alias("batch_id"),
        (col("rank") % col("batch_rows")).alias("slot"),
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, **options: int
) -> DataFrame:
    """Count the tokens in each full text, plus one EOS token, and batch them using ``pack_lengths`` with ``options``.

    A null or empty text yields only the EOS token. Chunk offsets index into the token ids stored by ``write_tokens``.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def count_tokens(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(get_encoder().count(texts) + 1)]

    # Overwrite the text column with the count to avoid serialising the text back from the Python worker.
    token_counts = append_computed_columns(
        select_texts(docs),
        ["text"],
        {"text": "bigint"},
        lambda: count_tokens,
        SLICE_BYTES,
    )
    return pack_lengths(token_counts.withColumnRenamed("text", "n_tokens"), **options)

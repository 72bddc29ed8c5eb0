"""Deduplicate lines shared by many documents, using a sharded minimal perfect hash index.

Spark computes the document frequency of each distinct 128-bit line hash. The hashes are partitioned into shards, each
stored as a perfect hash function and three arrays: fingerprint, document count and largest document id. Documents
then probe those arrays, so individual lines are never shuffled or joined as text.

Most lines occur in only one document and are not indexed. A line with no matching fingerprint is treated as unique.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfcast.llm.arrays import (
    list_lengths,
    build_list_array,
    run_bounds,
    run_start_mask,
    sum_runs,
    split_batches,
)
from shelfcast.llm.corpus import SLICE_BYTES, append_computed_columns, select_texts
from shelfcast.llm.perfect_hash import PerfectHash
from shelfcast.sources.staging import stage

WHITESPACE = " \t\n\v\f\r"
MAX_COUNT = 2**16 - 1
BYTES_PER_SLOT = 19

OCCURRENCE_SCHEMA = "doc_id bigint, high bigint, low bigint"
SHARD_SCHEMA = "shard bigint, level_sizes array<bigint>, marks binary, fingerprints binary, counts binary, last_docs binary"
OUTPUT_SCHEMA = {"text": "string", "n_lines": "bigint", "n_dropped": "bigint"}


class _HashedLines:
    """A batch of texts split into lines, with a hash for each normalised line of at least ``min_chars`` characters."""

    def __init__(self, column: pa.Array, min_chars: int):
        line_lists = pc.split_pattern(column.fill_null(""), "\n")
        self.column = column
        self.lines = line_lists.flatten()
        self.per_text = list_lengths(line_lists)
        keys = pc.ascii_lower(pc.ascii_trim(self.lines, WHITESPACE))
        self.hashed = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        digests = map(
            xxhash.xxh3_128_digest,
            keys.take(self.hashed).cast(pa.large_binary()).to_pylist(),
        )
        self.hashes = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
        self.rows = np.repeat(np.arange(len(column)), self.per_text)[self.hashed]

    def without(self, drop_mask: np.ndarray) -> list[pa.Array]:
        """Remove the hashed lines selected by ``drop_mask`` and return the output columns."""
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[self.hashed[drop_mask]] = False
        n_kept = sum_runs(keep_mask, self.per_text)
        joined = pc.binary_join(
            build_list_array(self.lines.filter(keep_mask), n_kept),
            pa.scalar("\n", self.lines.type),
        )
        text = pc.if_else(self.column.is_valid(), joined, self.column)
        return [
            text,
            pa.array(self.per_text, pa.int64()),
            pa.array(self.per_text - n_kept),
        ]


@dataclass(frozen=True)
class _IndexShard:
    function: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    last_docs: np.ndarray

    @classmethod
    def from_row(cls, row: dict[str, Any]) -> Self:
        return cls(
            PerfectHash(row["level_sizes"], np.frombuffer(row["marks"], "<u8")),
            np.frombuffer(row["fingerprints"], "<i8"),
            np.frombuffer(row["counts"], "<u2"),
            np.frombuffer(row["last_docs"], "<i8"),
        )

    def drops(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_docs: int
    ) -> np.ndarray:
        """Return a mask of the lines that occur in at least ``min_docs`` documents, including one with a larger id."""
        slots = self.function.slots(hashes.view(np.uint64))
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == hashes[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= min_docs)
            & (self.last_docs[slots] != doc_ids)
        )


def _extract_hash_pairs(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()])


def _extract_line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the distinct line hashes of each document with a non-null id."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", SLICE_BYTES):
            lines = _HashedLines(batch["text"], min_chars)
            occurrences = pa.table(
                [batch["doc_id"].take(lines.rows), *lines.hashes.T],
                names=["doc_id", "high", "low"],
            )
            yield from occurrences.group_by(
                occurrences.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return (
        select_texts(docs)
        .filter(col("doc_id").isNotNull())
        .mapInArrow(hash_batches, OCCURRENCE_SCHEMA)
    )


def _build_shard(rows: pa.Table) -> pa.Table:
    hashes = _extract_hash_pairs(rows)
    perfect_hash = PerfectHash.build(hashes.view(np.uint64))
    slot_order = np.argsort(perfect_hash.slots(hashes.view(np.uint64)))
    shard = {
        "shard": rows["shard"][0].as_py(),
        "level_sizes": perfect_hash.level_sizes,
        "marks": perfect_hash.words.tobytes(),
        "fingerprints": hashes[slot_order, 1].tobytes(),
        "counts": np.minimum(rows["n_docs"].to_numpy(), MAX_COUNT)
        .astype("<u2")[slot_order]
        .tobytes(),
        "last_docs": rows["last_doc"].to_numpy()[slot_order].tobytes(),
    }
    return pa.Table.from_pylist([shard])


@dataclass(frozen=True)
class LineIndex:
    """A materialised index with one row per shard, reusable for any document frequency threshold."""

    shards: DataFrame
    n_shards: int
    n_slots: int
    min_chars: int


def build_line_index(
    docs: DataFrame, min_chars: int = 40, shard_slots: int = 250_000
) -> LineIndex:
    """Compute each line's document frequency and index the repeated lines in shards of about ``shard_slots`` lines."""
    line_counts = _extract_line_hashes(docs, min_chars).groupBy("high", "low")
    line_counts = line_counts.agg(
        count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc")
    )
    repeated = stage(line_counts.filter(col("n_docs") > 1), "line-counts")
    n_slots = repeated.count()
    n_shards = max(1, math.ceil(n_slots / shard_slots))
    shards = (
        repeated.withColumn("shard", pmod("high", n_shards))
        .groupBy("shard")
        .applyInArrow(_build_shard, SHARD_SCHEMA)
    )
    return LineIndex(stage(shards, "line-index"), n_shards, n_slots, min_chars)


def _probe_broadcast(docs: DataFrame, index: LineIndex, min_docs: int) -> DataFrame:
    """Drop common lines by broadcasting all index shards, which avoids shuffling the documents."""
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        [row.asDict() for row in index.shards.collect()]
    )
    n_shards = index.n_shards
    min_chars = index.min_chars

    def drop_lines(
        shards: dict[int, _IndexShard], texts: pa.Array, ids: pa.Array
    ) -> list[pa.Array]:
        lines = _HashedLines(texts, min_chars)
        doc_ids = ids.fill_null(0).to_numpy()[lines.rows]
        shard_ids = lines.hashes[:, 0] % n_shards
        order = np.argsort(shard_ids)
        drop_mask = np.zeros(len(shard_ids), bool)
        for start, length in zip(*run_bounds(run_start_mask(shard_ids[order]))):
            probe_idx = order[start : start + length]
            if shard := shards.get(shard_ids[probe_idx[0]]):
                drop_mask[probe_idx] = shard.drops(
                    lines.hashes[probe_idx], doc_ids[probe_idx], min_docs
                )
        return lines.without(
            drop_mask & ids.is_valid().to_numpy(zero_copy_only=False)[lines.rows]
        )

    def build_line_filter() -> Callable:
        return partial(
            drop_lines,
            {row["shard"]: _IndexShard.from_row(row) for row in broadcast_shards.value},
        )

    return append_computed_columns(
        docs, ["text", "doc_id"], OUTPUT_SCHEMA, build_line_filter
    )


def _probe_shuffled(
    docs: DataFrame, index: LineIndex, min_docs: int, task_probes: int
) -> DataFrame:
    """Drop common lines by cogrouping line hashes with their shard. Hot shards are replicated to mitigate skew."""
    min_chars = index.min_chars
    probes = stage(
        _extract_line_hashes(docs, min_chars).withColumn(
            "shard", pmod("high", index.n_shards)
        ),
        "line-probes",
    )
    replica_counts = stage(
        probes.groupBy("shard").agg(ceil(count("*") / task_probes).alias("copies")),
        "shard-copies",
    )
    probes = (
        probes.distinct()
        .join(replica_counts, "shard")
        .withColumn("copy", pmod(xxhash64("doc_id", "low"), "copies"))
    )
    shards = index.shards.join(replica_counts, "shard")
    shards = shards.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))

    def probe_shard(probe_rows: pa.Table, shard: pa.Table) -> pa.Table:
        if not (probe_rows.num_rows and shard.num_rows):
            return pa.table(
                {"doc_id": pa.array([], pa.int64()), "low": pa.array([], pa.int64())}
            )
        drop_mask = _IndexShard.from_row(shard.to_pylist()[0]).drops(
            _extract_hash_pairs(probe_rows), probe_rows["doc_id"].to_numpy(), min_docs
        )
        return probe_rows.select(["doc_id", "low"]).filter(drop_mask)

    def drop_lines(texts: pa.Array, drop_lists: pa.Array) -> list[pa.Array]:
        lines = _HashedLines(texts, min_chars)
        drop_sets = [set(fingerprints or ()) for fingerprints in drop_lists.to_pylist()]
        pairs = zip(lines.rows.tolist(), lines.hashes[:, 1].tolist())
        return lines.without(
            np.array(
                [fingerprint in drop_sets[row] for row, fingerprint in pairs], bool
            )
        )

    cogrouped = (
        probes.drop("copies")
        .groupBy("shard", "copy")
        .cogroup(shards.drop("copies").groupBy("shard", "copy"))
    )
    hits = (
        cogrouped.applyInArrow(probe_shard, "doc_id bigint, low bigint")
        .groupBy("doc_id")
        .agg(collect_list("low"))
    )
    id_col, drop_list_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("id", "verdicts")
    )
    joined = docs.join(
        hits.toDF(id_col, drop_list_col), col("doc_id") == col(id_col), "left"
    )
    return append_computed_columns(
        joined, ["text", drop_list_col], OUTPUT_SCHEMA, lambda: drop_lines
    ).drop(id_col, drop_list_col)


def drop_common_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    shard_slots: int = 250_000,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Drop common lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key
    has at least ``min_chars`` code points and occurs in at least ``min_docs`` documents, its lines are dropped from
    all of them except the one with the largest ``doc_id``. An index of up to ``max_broadcast_bytes`` is broadcast.
    A larger index stays sharded and the probes are shuffled to it, with the same result.

    All rows and other columns are preserved, but existing columns with the output names are overwritten. Rows that
    share an id count as one document. Rows with a null id are neither counted nor modified. A null or empty text
    counts as one empty line and is returned unchanged. Texts and lines can be of any length. Empty input returns an
    empty DataFrame.
    """
    if not 1 <= min_docs <= MAX_COUNT:
        raise ValueError(f"min_docs must be between 1 and {MAX_COUNT}")
    index = build_line_index(docs, min_chars, shard_slots)
    if index.n_slots * BYTES_PER_SLOT <= max_broadcast_bytes:
        return _probe_broadcast(docs, index, min_docs)
    return _probe_shuffled(docs, index, min_docs, task_probes=4 * shard_slots)

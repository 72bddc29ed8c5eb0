"""Exact substring deduplication using sharded suffix arrays.

The corpus is stored as compressed blocks, which exchange two rounds of requests and responses with the shards.

1. Blocks send the anchor hashes of their segments, and shards report which may also occur in another document. The
   remaining text, usually most of it, cannot contain duplicates and is pruned.
2. Blocks send the candidate segments, partitioned by anchor so that equal substrings land in the same shard. Each
   shard builds a suffix array, where equal substrings are adjacent, and flags those found in an earlier document.
3. Blocks merge the flagged substrings into spans and remove them.

Anchors and segments are deduplicated before they are sent. To mitigate skew, segments with a very frequent anchor are
split into individual substrings and spread over all shards. Hashes only route data; matches are verified on bytes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from shelfcast.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    run_bounds,
    run_start_mask,
    split_batches,
)
from shelfcast.llm.corpus import select_texts
from shelfcast.llm.segments import SegmentLayout, Segments, deduplicate_rows
from shelfcast.llm.suffix_array import SuffixSorter
from shelfcast.sources.staging import stage

UNIQUE, SHARED, FREQUENT = 0, 1, 2

# An anchor takes 6 bytes, versus about 90 for a segment, and needs no suffix array.
ANCHORS_PER_SEGMENT = 16

SPANS_SQL_TYPE = "array<struct<start:bigint,end:bigint>>"
BLOCK_SCHEMA = (
    "doc_ids array<bigint>, sizes array<bigint>, n_bytes bigint, packed binary"
)
REQUEST_SCHEMA = "block bigint, part bigint, shard bigint, items binary, notes binary"
RESPONSE_SCHEMA = "block bigint, part bigint, shard bigint, answer binary, load bigint"
RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, spans {SPANS_SQL_TYPE}, kept binary"


@dataclass(frozen=True)
class TaskLimits:
    """Limits on how much data a task holds in memory at once. They do not affect the result."""

    block_bytes: int = 2 << 20
    shard_segments: int = 100_000
    bucket_suffixes: int = 1 << 17


class _Block:
    """A concatenation of whole documents. A block with a very long document is processed in several parts."""

    def __init__(self, block_row: pa.Table, layout: SegmentLayout, sizing: TaskLimits):
        self.number = block_row["block"][0].as_py()
        self.shape = layout
        self.doc_ids = block_row["doc_ids"][0].values.to_numpy()
        self.offsets = lengths_to_offsets(block_row["sizes"][0].values.to_numpy())
        self.data = np.frombuffer(
            zstandard.decompress(block_row["packed"][0].as_py())
            + bytes(layout.row_bytes),
            np.uint8,
        )
        size = int(self.offsets[-1])
        step = sizing.block_bytes * 5 // 4
        self.parts = [
            range(start, min(start + step, size)) for start in range(0, size, step)
        ]

    def segments(self, part: range) -> Segments:
        return Segments.cut(self.data, self.offsets, self.doc_ids, part, self.shape)

    def messages(
        self, part: range, shards: np.ndarray, items: np.ndarray, metadata: np.ndarray
    ) -> list[dict]:
        """Build one compressed request per shard. The input arrays must be sorted by shard."""
        compress = zstandard.ZstdCompressor(level=1).compress
        return [
            {
                "block": self.number,
                "part": part.start,
                "shard": int(shards[start]),
                "items": compress(items[start : start + length].tobytes()),
                "notes": compress(metadata[start : start + length].tobytes()),
            }
            for start, length in zip(*run_bounds(run_start_mask(shards)))
        ]

    def without(self, duplicate_mask: np.ndarray) -> pa.Table:
        """Remove duplicate substrings, given a mask of their start positions, and return one row per document."""
        edges = np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
        starts = edges[::2]
        ends = edges[1::2] + self.shape.match_bytes - 1
        doc_idx = np.searchsorted(self.offsets, starts, "right") - 1
        is_new_span = run_start_mask(doc_idx)
        is_new_span[1:] |= starts[1:] > ends[:-1]
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        doc_idx = doc_idx[is_new_span]

        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), self.offsets[-1:]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        sizes = np.diff(self.offsets)
        deduped_sizes = sizes - np.bincount(doc_idx, ends - starts, len(sizes)).astype(
            np.int64
        )
        buffers = [
            lengths_to_offsets(deduped_sizes).astype(np.int32),
            self.data[: len(keep_mask)][keep_mask],
        ]
        deduped_texts = pa.Array.from_buffers(
            pa.binary(), len(sizes), [None, *map(pa.py_buffer, buffers)]
        )
        spans = pa.StructArray.from_arrays(
            [starts - self.offsets[doc_idx], ends - self.offsets[doc_idx]],
            ["start", "end"],
        )
        spans = build_list_array(spans, np.bincount(doc_idx, minlength=len(sizes)))
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_bytes": sizes,
                "spans": spans,
                "kept": deduped_texts,
            }
        )


def _assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign shards by the upper 32 bits of each hash, so that sorted hashes are also sorted by shard."""
    return (hashes >> 32) * n_shards >> 32


def _build_request_table(requests: list[dict]) -> pa.Table:
    fields = [(name, pa.int64()) for name in ("block", "part", "shard")]
    return pa.Table.from_pylist(
        requests, pa.schema([*fields, ("items", pa.binary()), ("notes", pa.binary())])
    )


def _unpack_arrays(
    requests: pa.Table, column: str, dtype: str
) -> tuple[np.ndarray, list[int]]:
    """Decompress the arrays in a request column and return their concatenation and individual lengths."""
    decompress = zstandard.ZstdDecompressor().decompress
    arrays = [
        np.frombuffer(decompress(payload), dtype)
        for payload in requests[column].to_pylist()
    ]
    return np.concatenate(arrays), [len(array) for array in arrays]


def _build_responses(
    requests: pa.Table, lengths: list[int], results: np.ndarray, loads: np.ndarray
) -> pa.Table:
    """Build one response per request, with the results in the same order as the request's items."""
    starts = lengths_to_offsets(lengths)[:-1]
    payloads = pa.array(
        [result.tobytes() for result in np.split(results, starts[1:])], pa.binary()
    )
    responses = requests.select(["block", "part", "shard"]).append_column(
        "answer", payloads
    )
    return responses.append_column(
        "load", pa.array(np.add.reduceat(loads, starts, dtype=np.int64))
    )


def _gather_responses(responses: pa.Table, part: range) -> np.ndarray:
    """Concatenate the response payloads for a block part, in request order."""
    part_responses = responses.filter(pc.equal(responses["part"], part.start)).sort_by(
        "shard"
    )
    return np.frombuffer(b"".join(part_responses["answer"].to_pylist()), np.uint8)


class _CandidateSegments:
    """The segments of a block part that may contain duplicates, with their distinct rows sorted by shard."""

    def __init__(
        self, block: _Block, part: range, anchor_responses: pa.Table, n_shards: int
    ):
        segments = block.segments(part)
        status = _gather_responses(anchor_responses, part)[
            np.unique(segments.hashes, return_inverse=True)[1]
        ]
        self.segments = segments.select(
            status == SHARED, status == FREQUENT, block.data, block.shape
        )
        rows = self.segments.rows(block.data, block.shape)
        inverse, unique_idx, min_doc_ids = deduplicate_rows(rows, self.segments.owners)
        shards = _assign_shards(self.segments.hashes[unique_idx], n_shards)
        order = np.argsort(shards, kind="stable")
        self.shards = shards[order]
        self.rows = rows[unique_idx[order]]
        self.first_owners = min_doc_ids[order]
        self.sent_as = np.argsort(order)[inverse]


@dataclass(frozen=True)
class _DedupStages:
    """The Arrow functions that Spark applies to blocks and shards."""

    shape: SegmentLayout
    sizing: TaskLimits

    def pack_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", self.sizing.block_bytes):
            documents = batch["text"].to_pylist()
            sizes = [len(document) for document in documents]
            block = {
                "doc_ids": batch["doc_id"].to_pylist(),
                "sizes": sizes,
                "n_bytes": sum(sizes),
            }
            yield pa.RecordBatch.from_pylist(
                [{**block, "packed": zstandard.compress(b"".join(documents))}]
            )

    def send_anchors(
        self, batches: Iterator[pa.RecordBatch], n_shards: int
    ) -> Iterator[pa.RecordBatch]:
        """Emit each part's distinct anchors with their segment counts, negated if all segments are in one document."""
        for block_row in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            block = _Block(block_row, self.shape, self.sizing)
            for part in block.parts:
                segments = block.segments(part)
                order = np.argsort(segments.hashes)
                starts, counts = run_bounds(run_start_mask(segments.hashes[order]))
                anchors = segments.hashes[order[starts]]
                doc_ids = segments.owners[order]
                is_single_doc = np.minimum.reduceat(
                    doc_ids, starts
                ) == np.maximum.reduceat(doc_ids, starts)
                signed_counts = np.where(is_single_doc, -counts, counts).astype("<i4")
                requests = block.messages(
                    part,
                    _assign_shards(anchors, n_shards),
                    anchors.astype("<u4"),
                    signed_counts,
                )
                yield from _build_request_table(requests).to_batches()

    def judge_anchors(self, requests: pa.Table) -> pa.Table:
        """Classify each anchor as unique, shared or frequent. ``load`` bounds the next round's segment count."""
        (anchors, lengths), (signed_counts, _) = _unpack_arrays(
            requests, "items", "<u4"
        ), _unpack_arrays(requests, "notes", "<i4")
        _, inverse, n_senders = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        is_frequent = (
            np.bincount(inverse, np.abs(signed_counts))
            > self.sizing.shard_segments // 4
        )
        status = np.where(is_frequent, FREQUENT, SHARED).astype(np.uint8)[inverse]
        status[(n_senders == 1)[inverse] & (signed_counts < 0)] = UNIQUE
        return _build_responses(
            requests,
            lengths,
            status,
            np.abs(signed_counts) * np.array([0, 1, self.shape.max_strings])[status],
        )

    def send_segments(
        self, block_row: pa.Table, anchor_responses: pa.Table, n_shards: int
    ) -> pa.Table:
        """Emit each part's distinct candidate segments, each with the smallest id of the documents containing it."""
        block = _Block(block_row, self.shape, self.sizing)
        requests = []
        for part in block.parts:
            candidates = _CandidateSegments(block, part, anchor_responses, n_shards)
            requests += block.messages(
                part, candidates.shards, candidates.rows, candidates.first_owners
            )
        return _build_request_table(requests)

    def find_repeats(self, requests: pa.Table) -> pa.Table:
        """Return one bit per substring of each segment, set if it also occurs in a document with a smaller id."""
        layout = self.shape
        (segment_bytes, _), (doc_ids, lengths) = _unpack_arrays(
            requests, "items", "u1"
        ), _unpack_arrays(requests, "notes", "<i8")
        inverse, unique_idx, row_doc_ids = deduplicate_rows(
            segment_bytes.reshape(-1, layout.row_bytes), doc_ids
        )
        rows = segment_bytes.reshape(-1, layout.row_bytes)[unique_idx]
        positions = np.flatnonzero(np.arange(layout.row_bytes) < rows[:, -1:])

        # Initialise each substring with its segment's document id, then take the minimum over each run of equal
        # substrings. The last run of a bucket may continue into the next bucket, so it is carried over.
        min_doc_ids = np.repeat(row_doc_ids[:, None], layout.max_strings, axis=1)
        sorter = SuffixSorter(rows.ravel())
        carryover = positions[:0]
        for bucket in filter(
            len, sorter.buckets(positions, self.sizing.bucket_suffixes)
        ):
            order = np.concatenate([carryover, bucket])
            starts, counts = run_bounds(
                np.append(True, ~sorter.start_alike(order, layout.match_bytes))
            )
            row_idx, substring_idx = np.divmod(
                order[np.repeat(counts > 1, counts)], layout.row_bytes
            )
            sizes = counts[counts > 1]
            min_doc_ids[row_idx, substring_idx] = np.repeat(
                np.minimum.reduceat(
                    row_doc_ids[row_idx], lengths_to_offsets(sizes)[:-1]
                ),
                sizes,
            )
            carryover = order[starts[-1] :]
        bits = np.packbits(min_doc_ids[inverse] < doc_ids[:, None], axis=1)
        return _build_responses(requests, lengths, bits, np.zeros(len(bits)))

    def cut_repeats(
        self, block_row: pa.Table, responses: pa.Table, n_shards: int
    ) -> pa.Table:
        """Remove substrings that a shard flagged or whose whole segment occurs in an earlier document of the part."""
        block = _Block(block_row, self.shape, self.sizing)
        substring_offsets = np.arange(self.shape.max_strings)
        anchor_responses = responses.filter(pc.invert(responses["final"]))
        segment_responses = responses.filter(responses["final"])
        duplicate_mask = np.zeros(block.offsets[-1], bool)
        for part in block.parts:
            candidates = _CandidateSegments(block, part, anchor_responses, n_shards)
            bits = _gather_responses(segment_responses, part).reshape(
                len(candidates.rows), math.ceil(len(substring_offsets) / 8)
            )
            is_duplicate = np.unpackbits(
                bits[candidates.sent_as], axis=1, count=len(substring_offsets)
            ).view(bool)
            is_duplicate |= (
                candidates.first_owners[candidates.sent_as] < candidates.segments.owners
            )[:, None]
            segment_idx, substring_idx = np.nonzero(
                is_duplicate & (substring_offsets < candidates.segments.counts[:, None])
            )
            duplicate_mask[candidates.segments.starts[segment_idx] + substring_idx] = (
                True
            )
        return block.without(duplicate_mask)


def remove_repeated_strings(
    docs: DataFrame, match_bytes: int = 50, sizing: TaskLimits = TaskLimits()
) -> DataFrame:
    """Remove every substring of ``match_bytes`` bytes that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes. Substrings never cross document boundaries and are always matched against the
    original input. Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges,
    zero-based and end-exclusive) and ``kept`` (the remaining bytes, as binary because a span can split a character).

    Rows with the same id are not deduplicated against each other. Rows with a null id pass through and are excluded
    from matching. Null text is treated as empty, and texts are never truncated. Other columns are ignored. Empty
    input produces an empty DataFrame.
    """
    if not 8 <= match_bytes <= 400:
        raise ValueError("match_bytes must be between 8 and 400")
    stages = _DedupStages(SegmentLayout(match_bytes), sizing)
    corpus = select_texts(docs).withColumn("text", col("text").cast("binary"))
    blocks = corpus.filter(col("doc_id").isNotNull()).mapInArrow(
        stages.pack_blocks, BLOCK_SCHEMA
    )
    blocks = stage(
        blocks.withColumn("block", monotonically_increasing_id()), "text-blocks"
    )

    def compute_shard_count(df: DataFrame, column: str, per_shard: float) -> int:
        return math.ceil((df.select(F.sum(column)).first()[0] or 1) / per_shard)

    def cogroup_with_blocks(responses: DataFrame, func, schema: str) -> DataFrame:
        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block_row, group: func(block_row, group, n_segment_shards), schema
        )

    bytes_per_anchor = stages.shape.max_strings / 2
    n_anchor_shards = compute_shard_count(
        blocks,
        "n_bytes",
        sizing.shard_segments * ANCHORS_PER_SEGMENT * bytes_per_anchor,
    )
    anchors = blocks.mapInArrow(
        lambda batches: stages.send_anchors(batches, n_anchor_shards), REQUEST_SCHEMA
    ).groupBy("shard")
    anchor_responses = stage(
        anchors.applyInArrow(
            lambda requests: stages.judge_anchors(requests), RESPONSE_SCHEMA
        ),
        "anchor-verdicts",
    )

    n_segment_shards = compute_shard_count(
        anchor_responses, "load", sizing.shard_segments
    )
    segments = cogroup_with_blocks(
        anchor_responses, stages.send_segments, REQUEST_SCHEMA
    ).groupBy("shard")
    segment_responses = stage(
        segments.applyInArrow(
            lambda requests: stages.find_repeats(requests), RESPONSE_SCHEMA
        ),
        "repeated-strings",
    )

    responses = anchor_responses.withColumn("final", lit(False)).union(
        segment_responses.withColumn("final", lit(True))
    )
    null_id_docs = corpus.filter(col("doc_id").isNull())
    null_id_docs = null_id_docs.select(
        "doc_id",
        F.length("text").cast("bigint"),
        F.array().cast(SPANS_SQL_TYPE),
        "text",
    )
    return cogroup_with_blocks(responses, stages.cut_repeats, RESULT_SCHEMA).union(
        null_id_docs
    )

"""Content-defined text segmentation, so that equal substrings can be routed to the same partition.

Each substring of the match length selects an anchor based only on its content: the position whose next eight bytes
have the lowest hash (a minimiser). Adjacent substrings usually share an anchor, and each such run forms a segment.
Equal substrings have equal anchors, so a segment whose anchor occurs in no other document has no cross-document
duplicates.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.arrays import (
    splitmix64_mix,
    concat_ranges,
    run_bounds,
    run_start_mask,
)

ANCHOR_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_32_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SegmentLayout:
    """Segment sizes derived from the match length."""

    match_bytes: int

    @property
    def anchor_bytes(self) -> int:
        """Anchor length: long enough to be selective, but short enough to be shared by many substrings."""
        return max(8, 2 * self.match_bytes // 5)

    @property
    def max_strings(self) -> int:
        """Maximum number of substrings that can contain the same anchor."""
        return self.match_bytes - self.anchor_bytes + 1

    @property
    def row_bytes(self) -> int:
        """Width of an encoded segment: its bytes, zero-padded to the maximum length, plus its substring count."""
        return self.match_bytes + self.max_strings


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def hash_at(data: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``length`` bytes at each position. ``length`` must be at least 8."""
    hashes = np.zeros(len(positions), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = splitmix64_mix(hashes ^ _sliding_uint64_view(data)[positions + offset])
    return hashes


def _select_minimisers(
    data: np.ndarray, n_windows: int, window_size: int
) -> np.ndarray:
    """Return the position with the lowest hash in each of the first ``n_windows`` sliding windows."""
    minimisers = np.empty(n_windows, np.int32)
    for start in range(0, n_windows, 1 << 15):
        end = min(start + (1 << 15), n_windows)
        keys = (
            _sliding_uint64_view(data)[start : end + window_size - 1]
            * ANCHOR_HASH_MULTIPLIER
            & ~LOW_32_MASK
        )
        keys |= np.arange(start, start + len(keys), dtype=np.uint64)
        width = 1
        while width < window_size:
            step = min(width, window_size - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width = width + step
        minimisers[start:end] = keys & LOW_32_MASK
    return minimisers


@dataclass(frozen=True)
class Segments:
    """Runs of substrings in a byte array, each with a start offset, substring count, document id and routing hash."""

    starts: np.ndarray
    counts: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray

    @classmethod
    def cut(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        chunk: range,
        layout: SegmentLayout,
    ) -> Self:
        """Segment the substrings that start in ``chunk``, a byte range of the concatenated documents.

        Substrings that cross a document boundary are skipped. ``data`` must have ``layout.row_bytes`` bytes of padding
        after the last document.
        """
        minimisers = _select_minimisers(
            data[chunk.start :], len(chunk), layout.max_strings
        )
        tail_bounds = (
            np.maximum(offsets[1:] - layout.match_bytes + 1, offsets[:-1]),
            offsets[1:],
        )
        tail_starts, tail_ends = (
            np.clip(tail_bounds, chunk.start, chunk.stop) - chunk.start
        )
        minimisers[concat_ranges(tail_starts, tail_ends - tail_starts)] = -1
        starts, counts = run_bounds(run_start_mask(minimisers))
        is_valid = minimisers[starts] >= 0
        anchors = minimisers[starts[is_valid]].astype(np.int64) + chunk.start
        starts = starts[is_valid] + chunk.start
        segment_doc_ids = doc_ids[np.searchsorted(offsets, starts, "right") - 1]
        return cls(
            starts,
            counts[is_valid],
            segment_doc_ids,
            hash_at(data, anchors, layout.anchor_bytes),
        )

    def select(
        self,
        to_keep: np.ndarray,
        to_split: np.ndarray,
        data: np.ndarray,
        layout: SegmentLayout,
    ) -> Self:
        """Keep the ``to_keep`` segments intact and split ``to_split`` into substrings routed by their full hash."""
        substring_starts = concat_ranges(self.starts[to_split], self.counts[to_split])
        return type(self)(
            np.concatenate([self.starts[to_keep], substring_starts]),
            np.concatenate([self.counts[to_keep], np.ones_like(substring_starts)]),
            np.concatenate(
                [
                    self.owners[to_keep],
                    np.repeat(self.owners[to_split], self.counts[to_split]),
                ]
            ),
            np.concatenate(
                [
                    self.hashes[to_keep],
                    hash_at(data, substring_starts, layout.match_bytes),
                ]
            ),
        )

    def rows(self, data: np.ndarray, layout: SegmentLayout) -> np.ndarray:
        """Encode each segment as a fixed-width row of bytes. Equal segments produce equal rows."""
        rows = sliding_window_view(data, layout.row_bytes)[self.starts]
        rows[:, layout.match_bytes :] *= (
            np.arange(1, layout.max_strings + 1) < self.counts[:, None]
        )
        rows[:, -1] = self.counts
        return rows


def deduplicate_rows(
    rows: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode rows. Return each row's code, plus a representative row index and minimum doc id per code."""
    binary_rows = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    encoded = binary_rows.dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_distinct = len(encoded.dictionary)
    row_indices = np.zeros(n_distinct, np.int64)
    min_doc_ids = np.full(n_distinct, np.iinfo(np.int64).max)
    row_indices[codes] = np.arange(len(rows))
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return codes, row_indices, min_doc_ids

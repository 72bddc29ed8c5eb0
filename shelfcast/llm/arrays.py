"""NumPy and Arrow primitives for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it, and at the first."""
    heads = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=heads[1:])
    return heads


def run_bounds(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs that begin where ``heads`` is true."""
    starts = np.flatnonzero(heads)
    return starts, np.diff(starts, append=len(heads))


def list_lengths(lists: pa.Array) -> np.ndarray:
    """The number of items in each list."""
    return pc.list_value_length(lists).to_numpy()


def build_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Consecutive values as lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each of several consecutive runs; 0 for an empty one."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str | int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``max_bytes`` in a text column, so that work arrays stay small."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
        for start, length in zip(
            *run_bounds(run_start_mask(lengths_to_offsets(sizes)[:-1] // max_bytes))
        ):
            yield batch.slice(start, length)
            # Arrow would keep its freed pages for as long as the Python worker lives, out of NumPy's reach.
            pa.default_memory_pool().release_unused()


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Booleans as 64-bit words, lowest bit first."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view("<u8")

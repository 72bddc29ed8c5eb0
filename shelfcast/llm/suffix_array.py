"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Only a sample of the suffixes, 6 in every 31, is ranked up front. The suffixes to sort are range-partitioned into
buckets, which are sorted one at a time by their first 31 bytes. Ties are broken without reading more text: for any two
positions, some shift below 31 moves both onto sampled positions, whose ranks determine the order.
"""

from collections.abc import Iterator

import numpy as np

from shelfcast.llm.arrays import run_bounds, run_start_mask

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

# A sort key packs a 24-bit tie group id, followed by five bytes of text or a rank.
KEY_BITS = 40
MAX_TEXT_BYTES = 1 << 27


def _find_ties(is_run_start: np.ndarray) -> np.ndarray:
    """Return the indices that belong to runs of more than one element."""
    return np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))


def _split_ties(
    order: np.ndarray, is_run_start: np.ndarray, tied_idx: np.ndarray, keys: np.ndarray
) -> None:
    """Sort each run of ties by key, in place, and start a new run wherever the key changes."""
    keys = np.cumsum(is_run_start[tied_idx], dtype=np.uint64) << KEY_BITS | keys.astype(
        np.uint64, copy=False
    )
    key_order = np.argsort(keys)
    order[tied_idx], is_run_start[tied_idx] = order[tied_idx][
        key_order
    ], run_start_mask(keys[key_order])


class SuffixSorter:
    """Sorts selected suffixes of a byte array, holding the text, the sample ranks and one bucket in memory."""

    def __init__(self, text: np.ndarray):
        if len(text) > MAX_TEXT_BYTES:
            raise ValueError(f"a text to sort can have at most {MAX_TEXT_BYTES} bytes")
        self.size = len(text)
        padded = np.pad(text, (0, 2 * PERIOD))
        self.words = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        is_sampled = np.isin(
            (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
        )
        self.shifts = (is_sampled[:, None] & is_sampled).argmax(axis=2)
        self.cover_places = np.cumsum(is_sampled[0]) - 1
        self.ranks = np.zeros(
            (self.size // PERIOD + 1) * len(DIFFERENCE_COVER), np.int32
        )
        self._rank_sample()

    def _word(self, positions: np.ndarray) -> np.ndarray:
        """Read eight bytes at each position as a big-endian integer, which preserves lexicographic order."""
        return self.words[positions].byteswap(inplace=True)

    def _slot(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + self.cover_places[positions % PERIOD]
        )

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the ranks of sampled suffixes. Ranks past the end are negative, so shorter suffixes sort first."""
        in_bounds = positions < self.size
        return np.where(
            in_bounds,
            self.ranks[self._slot(positions * in_bounds)],
            self.size - 1 - positions,
        )

    def _sort_by_period(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions sorted by at least their first ``PERIOD`` bytes, and a mask of where each run starts."""
        keys = self._word(positions)
        key_order = np.argsort(keys)
        order = positions[key_order]
        is_run_start = run_start_mask(keys[key_order])
        for depth in range(8, PERIOD, KEY_BITS // 8):
            tied_idx = _find_ties(is_run_start)
            _split_ties(
                order,
                is_run_start,
                tied_idx,
                self._word(order[tied_idx] + depth) >> 64 - KEY_BITS,
            )
        return order, is_run_start

    def _rank_sample(self) -> None:
        """Rank the sample by prefix doubling. A sampled position plus a multiple of the period is also sampled."""
        sample = (np.arange(0, self.size, PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        order, is_run_start = self._sort_by_period(sample[sample < self.size])
        active_idx, step = np.arange(len(order)), PERIOD
        while len(active_idx):
            self.ranks[self._slot(order[active_idx])] = np.maximum.accumulate(
                active_idx * is_run_start[active_idx]
            )
            active_idx = _find_ties(is_run_start)
            _split_ties(
                order,
                is_run_start,
                active_idx,
                self._rank(order[active_idx] + step) + step,
            )
            step *= 2

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share their first ``PERIOD`` bytes, returning -1, 0 or 1 for each."""
        shift = self.shifts[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + shift) - self._rank(right + shift))

    def _follows(self, positions: np.ndarray, splitter: np.ndarray) -> np.ndarray:
        """Return whether each suffix sorts after the suffix at the single position in ``splitter``."""
        is_greater = np.zeros(len(positions), bool)
        tied_idx = np.arange(len(positions))
        for depth in range(0, PERIOD, 8):
            words = self._word(positions[tied_idx] + depth)
            bound = self._word(splitter + depth)
            is_greater[tied_idx], tied_idx = words > bound, tied_idx[words == bound]
        is_greater[tied_idx] = self._compare_tied(positions[tied_idx], splitter) > 0
        return is_greater

    def sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort distinct positions by suffix. Prefix ties are resolved by a vectorised quicksort on the sample ranks."""
        order, is_run_start = self._sort_by_period(positions)
        rng = np.random.default_rng(0)
        tied_idx = _find_ties(is_run_start)
        while len(tied_idx):
            starts, lengths = run_bounds(is_run_start[tied_idx])
            pivots = np.repeat(order[tied_idx[starts + rng.integers(lengths)]], lengths)
            _split_ties(
                order,
                is_run_start,
                tied_idx,
                self._compare_tied(order[tied_idx], pivots) + 1,
            )
            tied_idx = tied_idx[_find_ties(is_run_start[tied_idx])]
        return order

    def buckets(self, positions: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of distinct positions in consecutive buckets of about ``bucket_size``."""
        n_buckets = -(-len(positions) // bucket_size)
        if not n_buckets:
            return
        sorted_sample = self.sort(
            np.unique(np.random.default_rng(0).choice(positions, 64 * n_buckets))
        )
        splitters = sorted_sample[
            np.arange(1, n_buckets) * len(sorted_sample) // n_buckets
        ]
        bounds, bucket_ids = self._word(splitters), []
        for chunk in np.array_split(positions, n_buckets):
            words = self._word(chunk)
            chunk_bucket_ids = np.zeros(len(chunk), np.min_scalar_type(n_buckets))
            for splitter, bound in zip(splitters[:, None], bounds):
                is_greater = words > bound
                tied_idx = np.flatnonzero(words == bound)
                is_greater[tied_idx] = self._follows(chunk[tied_idx], splitter)
                chunk_bucket_ids += is_greater
            bucket_ids.append(chunk_bucket_ids)
        bucket_ids = np.concatenate(bucket_ids)
        for bucket_id in range(n_buckets):
            yield self.sort(positions[bucket_ids == bucket_id])

    def start_alike(self, order: np.ndarray, length: int) -> np.ndarray:
        """Return whether each pair of adjacent suffixes shares a prefix of ``length`` bytes (at least 8)."""
        last_words = self.words[order + length - 8]
        same_prefix = last_words[1:] == last_words[:-1]
        for depth in range(0, length - 8, 8):
            pair_idx = np.flatnonzero(same_prefix)
            same_prefix[pair_idx] = (
                self.words[order[pair_idx] + depth]
                == self.words[order[pair_idx + 1] + depth]
            )
        return same_prefix

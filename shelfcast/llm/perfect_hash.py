"""A minimal perfect hash function on 128-bit keys, as a cascade of bitmaps (Limasset et al., 2017)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from shelfcast.llm.arrays import splitmix64_mix, lengths_to_offsets, pack_bits

BITS_PER_KEY = 2
MAX_LEVELS = 64


def _hash_to_cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        splitmix64_mix(splitmix64_mix(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
        % np.uint64(size)
    ).astype(np.int64)


@dataclass
class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1 using about 3.3 bits per key, without storing the keys.

    Keys are rows of two unsigned 64-bit words. Each level sets the bits that exactly one remaining key hashes to,
    and passes colliding keys to the next level. A key's slot is the rank of its bit: the number of set bits before it.
    """

    level_sizes: list[int]
    words: np.ndarray

    def __post_init__(self) -> None:
        self.marks_before = lengths_to_offsets(np.bitwise_count(self.words))

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build a perfect hash function for ``keys``, which must be distinct."""
        sizes, bitmaps = [], [np.zeros(0, np.uint64)]
        while len(keys):
            if len(sizes) == MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = -(-BITS_PER_KEY * len(keys) // 64) * 64
            cells = _hash_to_cells(keys, len(sizes), size)
            is_singleton = np.bincount(cells, minlength=size) == 1
            sizes.append(size)
            bitmaps.append(pack_bits(is_singleton))
            keys = keys[~is_singleton[cells]]
        return cls(sizes, np.concatenate(bitmaps))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the original key set gets -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes):
            word_idx, bit_idx = np.divmod(
                level_start + _hash_to_cells(keys[pending], level, size), 64
            )
            prefix_bits = self.words[word_idx] << (63 - bit_idx).astype(np.uint64)
            is_set = (prefix_bits >> 63).astype(bool)
            slots[pending[is_set]] = (
                self.marks_before[word_idx] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            level_start = level_start + size
        return slots

"""Compute word n-gram sets and their banded MinHash signatures for a batch of texts."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfcast.llm.arrays import (
    list_lengths,
    splitmix64_mix,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    sum_runs,
)

# Odd multiplier for the polynomial hash that combines consecutive words, or the rows of a band.
NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_sets(texts: pa.Array, ngram: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's n-grams of ``ngram`` lowercased words.

    Words are split on whitespace. A text with fewer words, or none, yields a single n-gram of all its words.
    """
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    n_words = sum_runs(is_word, list_lengths(word_lists))
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that short texts form a full n-gram and no n-gram spans two texts.
    offsets = lengths_to_offsets(n_words + ngram)
    padded = np.zeros(offsets[-1] + ngram, np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = word_hashes[
        words.indices.to_numpy()[is_word]
    ]
    hashes = np.zeros(offsets[-1], np.uint64)
    for pos in range(ngram):
        hashes = hashes * NGRAM_HASH_MULTIPLIER + padded[pos : pos + len(hashes)]
    hashes = splitmix64_mix(hashes)
    sorted_ngrams = (
        np.sort(hashes[start : start + size])
        for start, size in zip(offsets, np.maximum(n_words - ngram + 1, 1))
    )
    return [ngrams[run_start_mask(ngrams)] for ngrams in sorted_ngrams]


@dataclass(frozen=True)
class LshBanding:
    """An LSH layout of ``bands`` by ``rows`` MinHash values. Two sets are candidates if all rows of any band match."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Self:
        """The most selective banding within ``max_hashes`` that finds a pair at the threshold with this probability."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity match in at least one band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def band_hashes(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a hash matrix with one row per set and one column per band. Different bands collide only by chance."""
        offsets = lengths_to_offsets([len(ngrams) for ngrams in sets])[:-1]
        all_ngrams = np.concatenate(sets).astype(np.uint32)
        seeds = splitmix64_mix(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
            * NGRAM_HASH_MULTIPLIER
        )
        hashes = np.tile(seeds[: self.bands, None], len(sets))
        permuted = np.empty_like(all_ngrams)
        for hash_idx, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            minhashes = np.minimum.reduceat(
                np.multiply(all_ngrams, multiplier, out=permuted), offsets
            )
            band = hashes[hash_idx // self.rows]
            band *= NGRAM_HASH_MULTIPLIER
            band += minhashes
        return splitmix64_mix(hashes).T.astype(np.int64)

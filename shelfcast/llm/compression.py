"""Split text into sliding word windows and compare their compressed sizes under two zstandard dictionaries."""

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from shelfcast.llm.arrays import (
    list_lengths,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    sum_runs,
)

PUNCTUATION = string.punctuation + "«»‘’‚“”„…¡¿"

# Shorter matches occur by chance too often to be predictive of a window's class.
MIN_MATCH = 6

# Prefix for each window. A segment with the same prefix needs fewer letters to match there than inside a word.
ANCHOR = " "

# zstandard stores a block raw if it barely compresses, which would hide small savings. This padding always compresses.
FILLER = "\0" * 32


def word_windows(
    texts: pa.Array, window_size: int
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all space-padded sliding windows of ``window_size`` lower-cased words, and their source row indices.

    Words are split on whitespace and stripped of surrounding punctuation. A shorter text yields a single window.
    """
    tokens = pc.utf8_split_whitespace(
        pc.utf8_lower(texts.fill_null("").cast(pa.string()))
    )
    words = pc.utf8_trim(tokens.flatten(), PUNCTUATION)
    is_word = pc.binary_length(words).to_numpy() > 0
    n_words = sum_runs(is_word, list_lengths(tokens))
    n_windows = np.maximum(n_words - window_size + 1, n_words > 0)
    row_indices = np.repeat(np.arange(len(texts)), n_windows)
    lengths = np.minimum(n_words, window_size)[row_indices]
    window_words = words.filter(is_word).take(
        concat_ranges(
            concat_ranges(lengths_to_offsets(n_words)[:-1], n_windows), lengths
        )
    )
    windows = pc.binary_join(
        build_list_array(window_words, lengths), " "
    ).dictionary_encode()
    padded = pc.binary_join_element_wise("", windows.dictionary, "", " ")
    return pa.DictionaryArray.from_arrays(windows.indices, padded), row_indices


def build_dictionary(segments: Iterable[str], max_bytes: int) -> bytes:
    """Build up to ``max_bytes`` of dictionary content from best-first segments. The best go last, nearest the data."""
    return "".join(reversed(list(segments))).encode()[-max_bytes:]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=17,
        hash_log=15,
        chain_log=15,
        search_log=5,
        min_match=MIN_MATCH,
    )
    # Pad the content because the last eight bytes of a dictionary are never searched.
    dictionary = zstandard.ZstdCompressionDict(
        content + b"\xff" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


class DualDictionaryCompressor:
    """Compares the compressed sizes of windows under a target dictionary and a baseline dictionary."""

    def __init__(self, dictionary: bytes, baseline: bytes):
        self.compressors = _build_compressor(dictionary), _build_compressor(baseline)

    def savings(self, windows: pa.Array) -> np.ndarray:
        """Return the bytes saved per window by the target dictionary relative to the baseline."""
        padded = pc.binary_join_element_wise(
            ANCHOR, windows.cast(pa.string()), FILLER, ""
        )
        data = padded.cast(pa.binary()).to_pylist()
        sizes, baseline_sizes = (
            np.fromiter(map(len, map(cctx.compress, data)), np.int64)
            for cctx in self.compressors
        )
        return baseline_sizes - sizes

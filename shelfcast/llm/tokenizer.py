"""Batch tokenization of texts using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfcast.llm.arrays import lengths_to_offsets, concat_ranges, sum_runs

DEFAULT_FILE = "word_bpe_49k.json"

# Word cache limit, about 35 MB per Python worker. Once the cache is full, new words are re-encoded in every batch.
MAX_REMEMBERED_WORDS = 1_000_000

# Per-word encoding is enabled only if it produces the same token ids as whole-text encoding on this text.
PROBE = " It's 12 o'clock,\tÉlan\r\n\n  naïve ... a\vb\fc. The end., e.g. No.5 "
SEPARATOR = "^"
WORDS_PER_CALL = 128

SPACE, CASE_BIT = ord(" "), 0x20


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into normalized words and return the words and the word count per text.

    To minimize the number of distinct words, each ASCII whitespace character becomes a space that starts a new word.
    A period or comma after a letter also starts a word, and an ASCII capital between whitespace and a letter is
    lowercased.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].copy()
    offsets = offsets - offsets[0]
    data[data - ord("\t") < 5] = SPACE
    is_letter = (data | CASE_BIT) - ord("a") < 26
    is_start = np.append(data == SPACE, True)
    data[1:-1] |= (is_start[:-3] & is_letter[1:-1] & is_letter[2:]) * np.uint8(CASE_BIT)
    is_start[1:-1] |= is_letter[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_start[offsets] = True
    bounds = np.flatnonzero(is_start)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    return words, np.diff(np.searchsorted(bounds, offsets))


class Encoder:
    """Tokenizer wrapper that returns the same token ids as the library, without adding special tokens.

    If the tokenizer ignores case and whitespace, each distinct word is encoded once and cached, which is several
    times faster than encoding the full text.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.min_scalar_type(max(self.tokenizer.get_vocab().values()))
        self.separator, _ = self._encode([SEPARATOR])
        self.words, self.ids, self.offsets = (
            pa.array([], pa.large_string()),
            self.separator[:0],
            lengths_to_offsets([]),
        )
        added_tokens = " ".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe = f"{PROBE} {added_tokens} {added_tokens.title()}"
        text_ids = self._encode([probe])[0]
        word_ids = self._encode(_split_words(pa.array([probe]))[0].to_pylist())[0]
        self.by_word = len(self.separator) == 1 and np.array_equal(text_ids, word_ids)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), self.id_type), np.fromiter(
            map(len, id_lists), np.int64
        )

    def _encode_words(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one delimited string, or individually if any word contains the separator token."""
        ids, _ = self._encode([f" {SEPARATOR} ".join((*words, ""))])
        is_separator = ids == self.separator[0]
        word_ends = np.flatnonzero(is_separator)
        if len(word_ends) != len(words):
            return self._encode(list(words))
        return ids[~is_separator], np.diff(word_ends, prepend=-1) - 1

    def _spell(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Look up each word in the cache and encode the cache misses.

        Return a token id buffer, each word's offset and length in that buffer, and the word count per text.
        """
        words, n_words = _split_words(texts)
        words = words.dictionary_encode()
        distinct_words = words.dictionary
        cache_to_batch = (
            pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[cache_to_batch[cache_to_batch >= 0]] = np.flatnonzero(
            cache_to_batch >= 0
        )

        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        encoded = [
            self._encode([]),
            *map(self._encode_words, batched(new_words.to_pylist(), WORDS_PER_CALL)),
        ]
        new_ids, new_lengths = map(np.concatenate, zip(*encoded))
        id_buffer = np.concatenate([self.ids, new_ids])
        offsets = np.concatenate([self.offsets, len(self.ids) + np.cumsum(new_lengths)])
        if (
            len(self.words) < MAX_REMEMBERED_WORDS
            and len(id_buffer) < 16 * MAX_REMEMBERED_WORDS
        ):
            self.words, self.ids, self.offsets = (
                pa.concat_arrays([self.words, new_words]),
                id_buffer,
                offsets,
            )

        starts = offsets[cache_indices]
        word_indices = words.indices.to_numpy()
        return (
            id_buffer,
            starts[word_indices],
            (offsets[cache_indices + 1] - starts)[word_indices],
            n_words,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self.by_word:
            return self._encode(texts.to_pylist())
        id_buffer, starts, lengths, n_words = self._spell(texts)
        return id_buffer[concat_ranges(starts, lengths)], sum_runs(lengths, n_words)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count per text."""
        if not self.by_word:
            return self.encode(texts)[1]
        _, _, lengths, n_words = self._spell(texts)
        return sum_runs(lengths, n_words)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file from the driver, defaulting to ``DEFAULT_FILE`` in ``TOKENIZER_DIR``.

    The returned function lazily creates one encoder per Python worker, so the word cache is reused across tasks.
    """
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    state = spark.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in state.value:
            state.value["encoder"] = Encoder(state.value["definition"])
        return state.value["encoder"]

    return get_encoder

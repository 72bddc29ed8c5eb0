"""A file format that stores token ids as directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Ids are replaced by their frequency rank, and each rank is split into bytes. Level 0 holds the lowest byte of every
token, level 1 the second byte of those that have one, and so on. A continuation bitmap per level flags the tokens with
more bytes, and a rank directory counts the set bits before every 512th bit, which gives a token's index in the next
level. Reading any token takes at most three small reads per level, without decoding the preceding tokens.

All integers are little-endian. File layout:

    magic          8 bytes
    sizes          6 x int64: counts of documents, distinct ids, and tokens in each of the four levels
    doc_ids        int64 per document
    doc_offsets    int64 per document, plus the end offset
    symbols        uint32 per distinct id, most frequent first
    per level      one byte per token; then, except in the last level, the bitmap and an int64 per 512 bits
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import lengths_to_offsets

MAGIC = b"TOKDAC01"
LEVELS = 4
BLOCK_BITS = 512
BLOCK_BYTES = BLOCK_BITS // 8


def encode(
    doc_ids: np.ndarray, doc_lengths: np.ndarray, token_ids: np.ndarray
) -> Iterator[bytes]:
    """Yield the serialised sections of a token file. ``token_ids`` holds the documents' concatenated tokens."""
    frequencies = np.bincount(token_ids)
    symbols = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    ranks = np.zeros(len(frequencies), np.uint32)
    ranks[symbols] = np.arange(len(symbols))

    codes = ranks[token_ids]
    level_sections = []
    level_sizes = [0] * LEVELS
    for level in range(LEVELS):
        level_sizes[level] = len(codes)
        level_sections.append(codes.astype(np.uint8))
        has_next_byte = codes > 0xFF
        if not has_next_byte.any():
            break
        bitmap = np.packbits(has_next_byte, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % BLOCK_BYTES))
        popcounts = (
            np.bitwise_count(bitmap)
            .reshape(-1, BLOCK_BYTES)
            .sum(axis=1, dtype=np.int64)
        )
        level_sections += [bitmap, lengths_to_offsets(popcounts)[:-1].astype("<i8")]
        codes = codes[has_next_byte] >> 8

    yield MAGIC
    for values in (
        [len(doc_ids), len(symbols), *level_sizes],
        doc_ids,
        lengths_to_offsets(doc_lengths),
    ):
        yield np.asarray(values, "<i8").tobytes()
    for section in (symbols.astype("<u4"), *level_sections):
        yield section.tobytes()


class TokenFile:
    """Random-access reader for an open token file. Only the header and symbol table are cached."""

    def __init__(self, source: pa.NativeFile):
        if source.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a token file")
        self.source = source
        self.n_docs, self.n_symbols, *level_sizes = self._read(
            len(MAGIC), "<i8", 2 + LEVELS
        ).tolist()
        self.n_tokens = level_sizes[0]
        self.documents_at = len(MAGIC) + 8 * (2 + LEVELS)
        self.symbols_at = self.documents_at + 8 * (2 * self.n_docs + 1)
        self.levels, data_offset = [], self.symbols_at + 4 * self.n_symbols
        for size in filter(None, level_sizes):
            n_blocks = -(-size // BLOCK_BITS)
            self.levels.append(
                (
                    data_offset,
                    data_offset + size,
                    data_offset + size + n_blocks * BLOCK_BYTES,
                )
            )
            data_offset += size + n_blocks * (BLOCK_BYTES + 8)

    def _read(self, offset: int, dtype: str, count: int) -> np.ndarray:
        return np.frombuffer(
            self.source.read_at(count * np.dtype(dtype).itemsize, offset), dtype, count
        )

    @cached_property
    def symbols(self) -> np.ndarray:
        """The lookup table from code to token id."""
        return self._read(self.symbols_at, "<u4", self.n_symbols)

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the document ids and their token offsets. The final offset is the total token count."""
        values = self._read(self.documents_at, "<i8", 2 * self.n_docs + 1)
        return values[: self.n_docs], values[self.n_docs :]

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids from position ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"tokens {start} to {stop} of {self.n_tokens}")
        codes = np.zeros(stop - start, np.uint32)
        pending_idx = np.arange(stop - start)
        for level, (data_offset, bitmap_offset, directory_offset) in enumerate(
            self.levels
        ):
            count = len(pending_idx)
            codes[pending_idx] |= (
                self._read(data_offset + start, "u1", count).astype(np.uint32)
                << 8 * level
            )
            if not count or level == len(self.levels) - 1:
                break
            block, bit_offset = divmod(start, BLOCK_BITS)
            bitmap = self._read(
                bitmap_offset + block * BLOCK_BYTES, "u1", -(-(bit_offset + count) // 8)
            )
            has_next_byte = np.unpackbits(
                bitmap, count=bit_offset + count, bitorder="little"
            ).view(bool)
            start = int(
                self._read(directory_offset + 8 * block, "<i8", 1)[0]
                + has_next_byte[:bit_offset].sum()
            )
            pending_idx = pending_idx[has_next_byte[bit_offset:]]
        return self.symbols[codes]

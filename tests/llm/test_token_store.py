import io
import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import queries, token_file, tokenizer
from shelfcast.llm.corpus import read
from shelfcast.llm.token_store import read_tokens, lookup_tokens, write_tokens
from tests.llm.support import (
    collect_by_doc_id,
    corpus,
    random_text,
    with_clashing_columns,
)
from tests.support import frame

FRAGMENTS = [
    *"aJZ \n\v^.,7",
    "'s",
    "\u030c",
    "é",
    "́",
    " ",
    "\x1c",
    "Σ",
    "語",
    "<|endoftext|>",
]


def definition(filename: str = tokenizer.DEFAULT_FILE) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def plain_ids():
    reference_tokenizer = Tokenizer.from_str(definition())
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def encoder():
    return tokenizer.Encoder(definition())


class CountingSource:
    """In-memory byte source that tracks the number of bytes read."""

    def __init__(self, content: bytes):
        self.content, self.bytes_read = content, 0

    def read_at(self, n_bytes: int, offset: int) -> bytes:
        self.bytes_read += n_bytes
        return self.content[offset : offset + n_bytes]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, lengths = encoder.encode(pa.array(texts))
    assert encoder.by_word and ids.tolist() == [
        token for text in texts for token in plain_ids(text)
    ]
    assert (
        lengths.tolist()
        == encoder.count(pa.array(texts)).tolist()
        == [len(plain_ids(text)) for text in texts]
    )


def test_cache_eviction_does_not_change_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizer, "MAX_REMEMBERED_WORDS", 10)
    small_cache_encoder = tokenizer.Encoder(definition())
    rng = random.Random(0)
    for text in (random_text(rng, 12) for _ in range(5)):
        assert small_cache_encoder.encode(pa.array([text]))[0].tolist() == plain_ids(
            text
        )
    assert len(small_cache_encoder.words) == 12


def test_whitespace_preserving_tokenizer_encodes_full_text():
    byte_encoder = tokenizer.Encoder(definition("byte_bpe_50k.json"))
    assert (
        byte_encoder.tokenizer.decode(
            byte_encoder.encode(pa.array(["a  b\nc"]))[0].tolist()
        )
        == "a  b\nc"
    )


@pytest.mark.parametrize(
    ("n_symbols", "n_levels"), [(1, 1), (256, 1), (257, 2), (70_000, 3)]
)
def test_random_access_reads_bounded_bytes_per_token(n_symbols, n_levels):
    rng = np.random.default_rng(0)
    ids = 3 * rng.permutation(
        np.concatenate(
            [np.arange(n_symbols), rng.zipf(1.3, 102_400 - n_symbols) % n_symbols]
        )
    )
    source = CountingSource(
        b"".join(token_file.encode(np.array([-5, 9]), np.array([1, len(ids) - 1]), ids))
    )
    reader = token_file.TokenFile(source)
    assert len(reader.levels) == n_levels and np.array_equal(
        reader.tokens(0, len(ids)), ids
    )
    assert [part.tolist() for part in reader.documents()] == [[-5, 9], [0, 1, len(ids)]]
    assert np.array_equal(reader.tokens(511, 1700), ids[511:1700]) and not len(
        reader.tokens(len(ids), len(ids))
    )
    for position in [0, 511, 512, len(ids) - 1, *rng.integers(len(ids), size=200)]:
        source.bytes_read = 0
        assert reader.tokens(position, position + 1) == ids[position]
        assert source.bytes_read <= 1 + (1 + 64 + 8) * (n_levels - 1)
    with pytest.raises(IndexError):
        reader.tokens(0, len(ids) + 1)


def test_rejects_invalid_file_format():
    with pytest.raises(ValueError, match="not a token file"):
        token_file.TokenFile(pa.PythonFile(io.BytesIO(b"something else"), "r"))


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path, plain_ids):
    rng = random.Random(1)
    store_dir = str(tmp_path / "a store")
    rows = [
        (doc_id * 7 - 100, random_text(rng, 30)) for doc_id in rng.sample(range(60), 60)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, random_text(rng, 30_000)),
        (4, "b"),
        (4, "a"),
        (4, "a"),
        (2**62, "last"),
    ]
    manifest = write_tokens(
        with_clashing_columns(corpus(spark, [*rows, (None, "x")])),
        store_dir,
        2,
        file_tokens=500,
    )
    # Simulate a lost executor by leaving a partially written file that is not listed in the manifest.
    (tmp_path / "a store" / "tokens" / "0000000-00000-lost.dac").write_bytes(
        token_file.MAGIC
    )

    rows.sort(key=lambda row: (row[0], row[1] or ""))
    expected = [[*plain_ids(text), 2] for _, text in rows]
    actual = read_tokens(spark, store_dir).orderBy("start").collect()
    assert manifest.count() > 5 and [row.doc_id for row in actual] == [
        doc_id for doc_id, _ in rows
    ]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start for row in actual] == [0, *accumulate(map(len, expected[:-1]))]

    stream = [token for ids in expected for token in ids]
    valid_positions = [0, len(stream) - 1, *rng.sample(range(len(stream)), 50)]
    positions_df = frame(
        spark,
        {"position": "bigint"},
        [(pos,) for pos in (*valid_positions, 0, -1, len(stream), None)],
    )
    assert sorted(lookup_tokens(positions_df, store_dir).collect()) == [
        (pos, stream[pos]) for pos in sorted(set(valid_positions))
    ]
    with pytest.raises(FileExistsError):
        write_tokens(corpus(spark, rows), store_dir, 2)


def test_empty_input_writes_empty_store(spark, tmp_path):
    assert write_tokens(corpus(spark, []), str(tmp_path), 2).count() == 0
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_round_trip_query_matches_reference_tokenizer_across_partitions(
    spark, small, plain_ids
):
    expected, start = {}, 0
    for doc_id, text in sorted(
        collect_by_doc_id(read(spark, small, "documents"), "text").items()
    ):
        ids = np.array([*plain_ids(text), 2], "<u4")
        expected[doc_id], start = (start, len(ids), zlib.crc32(ids)), start + len(ids)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert (
        collect_by_doc_id(
            queries.token_store_round_trip(session, small),
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )

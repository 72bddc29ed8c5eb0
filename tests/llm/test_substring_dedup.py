import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.corpus import read
from shelfcast.llm.substring_dedup import TaskLimits, remove_repeated_strings
from shelfcast.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.support import (
    collect_by_doc_id,
    corpus,
    random_text,
    with_clashing_columns,
)

# Limits low enough to produce many blocks, parts, shards and buckets, and to trigger frequent-anchor handling.
SMALL_SIZING = TaskLimits(block_bytes=4000, shard_segments=100, bucket_suffixes=200)

REPEAT_PATTERNS = [b"\0", b"a", b"ab", b"\xff", b"abc" * 11 + b"d"]


def brute_force(rows: list[tuple], min_length: int = 50) -> list[tuple]:
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_substring = {}
    for doc_id, data in sorted(
        (row for row in encoded_rows if row[0] is not None), reverse=True
    ):
        min_id_by_substring.update(
            {
                data[offset : offset + min_length]: doc_id
                for offset in range(len(data) - min_length + 1)
            }
        )
    result = []
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and min_id_by_substring[data[offset : offset + min_length]] < doc_id
            ):
                removal_mask[offset : offset + min_length] = b"x" * min_length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        result.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return result


def collect_row_counts(df) -> Counter:
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(REPEAT_PATTERNS), st.integers(1, 70)), max_size=5
    ),
    st.sampled_from([40, 10_000]),
)
def test_buckets_form_suffix_array_with_long_common_prefixes(runs, bucket_size):
    text = b"".join(pattern * n_repeats for pattern, n_repeats in runs)[:1500]
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
            np.arange(len(text)), bucket_size
        )
    )
    assert [offset for bucket in buckets for offset in bucket] == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )
    assert all(len(bucket) <= 2 * bucket_size for bucket in buckets)


def test_removes_50_byte_duplicates_but_not_shorter_or_boundary_spanning_matches(spark):
    fifty_byte_text = "".join(map(chr, range(0xE0, 0xE0 + 25)))
    ascii_text = "".join(map(chr, range(40, 100)))
    rows = [
        (1, fifty_byte_text),
        (2, f"<{fifty_byte_text}{fifty_byte_text}>{fifty_byte_text}"),
        (3, ascii_text[:49]),
        (4, ascii_text[49:]),
        (5, ascii_text),
        (6, "ab" * 60),
    ]
    actual = collect_by_doc_id(
        remove_repeated_strings(corpus(spark, rows)), "spans", "kept"
    )
    assert actual.pop(2) == ([(1, 101), (102, 152)], b"<>")
    assert all(spans == [] for spans, _ in actual.values())


@pytest.mark.parametrize(
    ("length", "sizing"),
    [(50, TaskLimits()), (50, SMALL_SIZING), (13, TaskLimits(20_000, 2000, 1000))],
)
def test_edge_cases_match_brute_force(spark, length, sizing):
    rng = random.Random(3)
    passages = [random_text(rng, rng.randint(4, 30)) for _ in range(12)]
    long_text = random_text(rng, 3000)
    mixed_texts = (
        " ".join(
            rng.choice([*passages, random_text(rng, 9)])[rng.randint(0, 5) :]
            for _ in range(4)
        )
        for _ in range(90)
    )
    rows = list(zip(rng.sample(range(-50, 50), 90), mixed_texts))
    rows += [
        (100, None),
        (101, ""),
        (None, passages[0]),
        (102, long_text),
        (103, long_text[:9000] + "!" + long_text[9000:]),
    ]
    rows += [
        (104, "a" * 300),
        (105, "a" * 6000),
        (106, "\0" * 60),
        (107, "\0" * 49),
        (2**63 - 1, "\0" * 70),
    ]
    rows += [rows[0], (108, "ab" * 40), (108, "ab" * 50)]
    result_df = remove_repeated_strings(
        with_clashing_columns(corpus(spark, rows)).repartition(3), length, sizing
    )
    assert collect_row_counts(result_df) == Counter(brute_force(rows, length))


@pytest.mark.parametrize("rows", [[], [(1, ""), (2, None)], [(1, "short")]])
def test_handles_empty_table_and_texts_below_min_length(spark, rows):
    assert collect_row_counts(remove_repeated_strings(corpus(spark, rows))) == Counter(
        brute_force(rows)
    )


def test_query_matches_brute_force(spark, small):
    expected = {
        doc_id: (
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force(
            read(spark, small, "documents")[["doc_id", "text"]].collect()
        )
    }
    assert (
        collect_by_doc_id(
            queries.substring_dedup(spark, small),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )

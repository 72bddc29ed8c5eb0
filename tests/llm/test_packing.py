import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.packing import optimal_boundaries, pack_documents, pack_lengths
from tests.llm.support import collect_by_doc_id, corpus, with_clashing_columns
from tests.support import frame

LENGTHS_SCHEMA = {"doc_id": "bigint", "n_tokens": "int"}


def count_padded_tokens(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * min(boundary for boundary in boundaries if boundary >= length)
        for length, count in histogram.items()
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, [*candidate, max_length])
        for candidate in candidates
    )


def test_tie_break_prefers_lower_boundary():
    assert optimal_boundaries({1: 1, 2: 1, 3: 1}, 2) == [1, 3]


def test_batches_fill_token_budget_and_preserve_all_tokens(spark):
    rng = random.Random(0)
    rows = [(doc_id, rng.choice([7, 7, rng.randint(1, 100)])) for doc_id in range(400)]
    rows += [
        (500, 1001),
        (501, 200),
        (502, 0),
        (503, None),
        (504, -3),
        *[(None, 9), (505, 9)] * 20,
    ]
    options = {"max_length": 100, "n_buckets": 4, "token_budget": 256, "cell_rows": 16}
    lengths_df = with_clashing_columns(frame(spark, LENGTHS_SCHEMA, rows))
    packed_rows = pack_lengths(lengths_df, **options).collect()

    pieces = [
        (doc_id, offset // 100, offset, min(100, n - offset))
        for doc_id, n in rows
        for offset in range(0, n or 0, 100)
    ]
    assert Counter(row[:4] for row in packed_rows) == Counter(pieces)
    boundaries = optimal_boundaries(Counter(piece[3] for piece in pieces), 4)
    assert all(
        row.padded_length
        == min(boundary for boundary in boundaries if boundary >= row.n_tokens)
        for row in packed_rows
    )

    expected, batch_id = [], 0
    for bucket, boundary in enumerate(boundaries):
        batch_size, row_count = 256 // boundary, sum(
            row.bucket == bucket for row in packed_rows
        )
        expected += [
            (batch_id + rank // batch_size, rank % batch_size, boundary)
            for rank in range(row_count)
        ]
        batch_id = expected[-1][0] + 1
    assert (
        sorted((row.batch_id, row.slot, row.padded_length) for row in packed_rows)
        == expected
    )
    assert Counter(
        pack_lengths(lengths_df.repartition(3), **options).collect()
    ) == Counter(packed_rows)


def test_handles_null_empty_and_long_texts_and_empty_table(spark):
    docs_df = with_clashing_columns(
        corpus(spark, [(1, None), (2, ""), (3, "word " * 50_000)])
    )
    token_counts_df = pack_documents(docs_df).groupBy("doc_id").sum("n_tokens")
    assert dict(token_counts_df.collect()) == {1: 1, 2: 1, 3: 50_001}
    assert pack_documents(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="token budget"):
        pack_documents(docs_df, max_length=10, token_budget=9)


def test_query_token_counts_match_token_store(spark, tiny):
    token_counts_df = (
        queries.length_bucket_batches(spark, tiny).groupBy("doc_id").sum("n_tokens")
    )
    assert dict(token_counts_df.collect()) == collect_by_doc_id(
        queries.token_store_round_trip(spark, tiny), "n_tokens"
    )

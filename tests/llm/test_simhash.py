import math
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import explode

from shelfcast.llm.simhash import (
    fingerprints,
    find_near_fingerprints,
    table_masks,
    with_neighbours,
)
from tests.llm.support import (
    collect_by_doc_id,
    corpus,
    get_executed_plan,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import frame

FINGERPRINT_SCHEMA = {"doc_id": "bigint", "fingerprint": "bigint"}


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def brute_force(text: str | None) -> int:
    bit_weights = [0] * 64
    for term, term_frequency in Counter(
        (text or "").lower().replace(",", " ").split()
    ).items():
        length = min(len(term), 10)
        term_code = (
            xxhash.xxh64_intdigest(term.encode(), seed=42) << 4 | length
        ) % 2**64
        term_hash = xxhash.xxh64_intdigest(term_code.to_bytes(8, "little"), seed=42)
        for bit in range(64):
            bit_weights[bit] += (
                length
                * int(16 * (1 + math.log(term_frequency)))
                * (1 if term_hash >> bit & 1 else -1)
            )
    return to_signed_int64(
        sum(1 << bit for bit, weight in enumerate(bit_weights) if weight > 0)
    )


def test_edge_cases_match_brute_force_without_python_udfs(spark):
    rng = random.Random(0)
    rows = [(doc_id, random_text(rng, doc_id * 20)) for doc_id in range(10)]
    rows += [
        (10, None),
        (11, ", ,"),
        (12, "tie, TIE, two two"),
        (13, random_text(rng, 40_000)),
        (None, "Él"),
        (1, "other"),
    ]
    result_df = fingerprints(with_clashing_columns(corpus(spark, [*rows, rows[3]])))
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (doc_id, brute_force(text)) for doc_id, text in rows
    )
    assert fingerprints(corpus(spark, [])).collect() == []


def test_hamming_distance_increases_with_edit_size(spark):
    rng = random.Random(1)
    base_tokens = words(rng, 600)
    rows = [
        (n_changed, " ".join(words(rng, n_changed) + base_tokens[n_changed:]))
        for n_changed in (0, 3, 150, 600)
    ]
    fingerprint_by_id = collect_by_doc_id(
        fingerprints(corpus(spark, rows)), "fingerprint"
    )
    small_edit_dist, quarter_edit_dist, full_edit_dist = (
        hamming_distance(fingerprint_by_id[0], fingerprint_by_id[n_changed])
        for n_changed in (3, 150, 600)
    )
    assert small_edit_dist <= 5 < quarter_edit_dist < full_edit_dist


def test_one_table_mask_per_block_combination():
    masks = table_masks(radius=3, blocks=6)
    assert len(set(masks)) == 20 and {
        (mask % 2**64).bit_count() for mask in masks
    } == {31, 32, 33}
    with pytest.raises(ValueError, match="more blocks"):
        table_masks(radius=3, blocks=3)


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (4, 5)])
def test_finds_each_neighbour_exactly_once(spark, radius, blocks):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(200)
    )
    rows = [
        (doc_id, to_signed_int64(rng.choice(centres) ^ flip_mask))
        for doc_id, flip_mask in enumerate(flip_masks)
    ]
    fingerprints_df = frame(spark, FINGERPRINT_SCHEMA, [*rows, (999, None)])
    options = {"radius": radius, "blocks": blocks, "tile_rows": 8}

    distinct_values = {value for _, value in rows}
    pairs = (
        find_near_fingerprints(fingerprints_df, **options)
        .select("fingerprint", explode("near.fingerprint"))
        .collect()
    )
    assert sorted(pairs) == sorted(
        (a, b)
        for a in distinct_values
        for b in distinct_values
        if 0 < hamming_distance(a, b) <= radius
    )

    neighbour_ids = {
        doc_id: [other_id for other_id, b in rows if hamming_distance(a, b) <= radius]
        for doc_id, a in rows
    }
    actual = collect_by_doc_id(
        with_neighbours(with_clashing_columns(fingerprints_df), **options),
        "n_near",
        "first_near_id",
    )
    assert actual == {
        **{doc_id: (len(ids) - 1, min(ids)) for doc_id, ids in neighbour_ids.items()},
        999: (None, None),
    }


def test_with_neighbours_handles_empty_table(spark):
    assert with_neighbours(frame(spark, FINGERPRINT_SCHEMA, [])).collect() == []

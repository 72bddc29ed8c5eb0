import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import queries
from shelfcast.llm.components import connected_components
from shelfcast.llm.corpus import read
from shelfcast.llm.jaccard_join import similarity_classes
from shelfcast.llm.minhash import LshBanding, ngram_sets
from tests.llm.support import (
    collect_by_doc_id,
    corpus,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import frame


def brute_force(docs: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    def extract_ngrams(text: str | None) -> set:
        tokens = (text or "").lower().split()
        return {
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        }

    doc_ngrams = {doc_id: extract_ngrams(text) for doc_id, text in docs.items()}
    class_ids, degrees = {doc_id: doc_id for doc_id in docs}, dict.fromkeys(docs, 0)
    for left_id, right_id in combinations(docs, 2):
        intersection_size = len(doc_ngrams[left_id] & doc_ngrams[right_id])
        if 5 * intersection_size >= 4 * (
            len(doc_ngrams[left_id]) + len(doc_ngrams[right_id]) - intersection_size
        ):
            degrees[left_id], degrees[right_id] = (
                degrees[left_id] + 1,
                degrees[right_id] + 1,
            )
            min_label, max_label = sorted([class_ids[left_id], class_ids[right_id]])
            class_ids = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in class_ids.items()
            }
    return {doc_id: (class_ids[doc_id], degrees[doc_id]) for doc_id in docs}


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert LshBanding.for_recall(0.8, 0.9999, 256) == LshBanding(bands=31, rows=6)
    assert (
        LshBanding(30, 6).recall(0.8) < 0.9999
        and LshBanding(36, 7).recall(0.8) < 0.9999
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.for_recall(0.1, 0.9999, 8)


def test_band_collisions_match_binomial_mean_and_variance():
    rng = random.Random(0)
    token_lists = [words(rng, 54) for _ in range(1000)]
    texts = pa.array(
        [
            " ".join(tokens)
            for base_tokens in token_lists
            for tokens in (base_tokens[:49], base_tokens[5:])
        ]
    )
    hashes = LshBanding(31, 6).band_hashes(ngram_sets(texts, 5))
    collisions = (hashes[::2] == hashes[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(31 * 0.8**6, rel=0.04)
    assert np.var(collisions) == pytest.approx(31 * 0.8**6 * (1 - 0.8**6), rel=0.2)


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 110)),
        (300, 300),
        (100, 200),
    ]
    roots = dict(
        connected_components(
            frame(spark, {"a": "bigint", "b": "bigint"}, edges)
        ).collect()
    )
    assert roots == {
        **dict.fromkeys(range(1, 24), 0),
        **dict.fromkeys([*range(101, 110), 200], 100),
    }


def test_edge_cases_and_tiled_group_match_brute_force(spark):
    rng = random.Random(2)
    base_tokens = words(rng, 100)
    boundary_tokens = words(rng, 60)
    long_text = random_text(rng, 40_000)
    docs = {}
    for doc_id in range(60):
        edited_tokens = list(base_tokens)
        for position in rng.sample(range(100), doc_id % 4):
            edited_tokens[position] = "changed"
        docs[doc_id - 30] = " ".join(edited_tokens)
    docs |= {
        100: " ".join(boundary_tokens[:49]),
        101: " ".join(boundary_tokens[5:54]),
        102: " ".join(boundary_tokens[11:]),
    }
    docs |= {
        110: None,
        111: "",
        112: " \n",
        120: "Two words",
        121: "two\tWORDS ",
        122: "two",
    }
    docs |= {130: long_text, 131: long_text[99:]}
    rows = [*docs.items(), (100, docs[100]), (None, docs[100])]
    actual = collect_by_doc_id(
        similarity_classes(with_clashing_columns(corpus(spark, rows)), block_rows=7),
        "class_id",
        "n_links",
    )
    assert actual == brute_force(docs)
    assert [actual[doc_id] for doc_id in (100, 101, 102)] == [
        (100, 1),
        (100, 1),
        (102, 0),
    ]


def test_deduplicates_by_doc_id_and_handles_empty_table(spark):
    assert collect_by_doc_id(
        similarity_classes(corpus(spark, [(1, "a"), (1, "b")])), "class_id", "n_links"
    ) == {1: (1, 0)}
    assert similarity_classes(corpus(spark, [])).collect() == []


def test_query_matches_brute_force(spark, tiny):
    actual = collect_by_doc_id(queries.jaccard_join(spark, tiny), "class_id", "n_links")
    assert actual == brute_force(
        collect_by_doc_id(read(spark, tiny, "documents"), "text")
    )
    assert any(n_links for _, n_links in actual.values())

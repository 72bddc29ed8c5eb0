"""The "insults" in this file are nonsense words made up for the tests."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import pmod, xxhash64

from shelfcast.llm import queries
from shelfcast.llm.compression import (
    DualDictionaryCompressor,
    build_dictionary,
    word_windows,
)
from shelfcast.llm.corpus import TABLES, read
from shelfcast.llm.toxicity import train_toxicity
from tests.llm.support import (
    collect_by_doc_id,
    corpus,
    get_executed_plan,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import frame

INSULTS = ["grumblewort", "snarflejack", "blightwhelp"]


def make_text_with_insults(
    rng: random.Random, n_insults: int, n_words: int = 80
) -> str:
    tokens = words(rng, n_words) + rng.choices(INSULTS, k=n_insults)
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, make_text_with_insults(rng, 3 * (doc_id % 4 == 0)))
        for doc_id in range(240)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(240)]
    # Duplicates of a toxic document must not cause its benign words to be learned as toxic.
    rows += [(doc_id, f"{rows[0][1]} bystander") for doc_id in range(300, 400)]
    labels += [(doc_id, 1) for doc_id in range(300, 400)]
    rows += [(None, "no id"), (500, None), (501, ""), (502, "unlabelled"), rows[1]]
    labels += [(None, 1), (500, 0), (501, 0), (502, None), (999, 1), (4, 0)]
    return train_toxicity(
        with_clashing_columns(corpus(spark, rows)),
        frame(spark, TABLES["labels"], labels),
    )


def test_word_windows_slide_within_document_boundaries():
    windows, row_indices = word_windows(
        pa.array(["One, two  «Three»!", None, " - ", "Él"]), 2
    )
    assert (windows.to_pylist(), row_indices.tolist()) == (
        [" one two ", " two three ", " él "],
        [0, 0, 3],
    )


def test_dictionary_improves_compression_only_for_matching_segments():
    compressor = DualDictionaryCompressor(
        build_dictionary([" grumblewort "], 100), build_dictionary([" marmalade "], 100)
    )
    toxic_savings, neutral_savings, benign_savings = compressor.savings(
        pa.array([" grumblewort ", " lighthouse ", " marmalade "])
    )
    assert toxic_savings > neutral_savings == 0 > benign_savings


def test_toxic_dictionary_contains_discriminative_words(model):
    assert all(f" {insult} ".encode() in model.toxic_dictionary for insult in INSULTS)
    assert b"bystander" not in model.toxic_dictionary


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(1)
    rows = [
        (doc_id, make_text_with_insults(rng, 3 * (doc_id % 2)).upper())
        for doc_id in range(60)
    ]
    assert collect_by_doc_id(model.score(corpus(spark, rows)), "predicted") == {
        doc_id: doc_id % 2 for doc_id in range(60)
    }


def test_detects_insults_that_share_stem_with_benign_word(spark):
    rng = random.Random(3)

    def make_text(*injected_words: str) -> str:
        return " ".join([random_text(rng, 40), *injected_words, random_text(rng, 40)])

    def make_insults() -> list[str]:
        return [f"wrex{suffix}" for suffix in words(rng, 3)]

    rows = [
        (
            doc_id,
            make_text(*make_insults()) if doc_id % 4 == 0 else make_text("wrexford"),
        )
        for doc_id in range(120)
    ]
    labels_df = frame(
        spark,
        TABLES["labels"],
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)],
    )
    holdout_df = corpus(
        spark,
        [
            (0, make_text()),
            (1, make_text(*["wrexford"] * 3)),
            (2, make_text(*make_insults())),
        ],
    )
    assert collect_by_doc_id(
        train_toxicity(corpus(spark, rows), labels_df).score(holdout_df), "predicted"
    ) == {0: 0, 1: 0, 2: 1}


def test_scores_edge_case_rows_without_truncation_or_shuffle(spark, model):
    long_text = random_text(random.Random(2), 100_000)
    toxic_text = " ".join(INSULTS * 100)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (5, f"{long_text} {toxic_text}"),
        (None, toxic_text),
        (6, toxic_text),
        (6, toxic_text),
    ]
    scored_df = model.score(with_clashing_columns(corpus(spark, rows)))
    assert "Exchange" not in get_executed_plan(scored_df)
    actual = scored_df.collect()
    assert [(row.doc_id, row.predicted) for row in actual] == [
        (row[0], i > 3) for i, row in enumerate(rows)
    ]
    assert [row.score for row in actual[:3]] == [0, 0, 0] and actual[0].toxic == "extra"
    assert model.score(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_predicts_non_toxic_when_training_class_is_missing(spark, labels):
    docs_df = corpus(spark, [(1, "some words")])
    model = train_toxicity(docs_df, frame(spark, TABLES["labels"], labels))
    assert collect_by_doc_id(model.score(docs_df), "score", "predicted") == {1: (0, 0)}


def test_generalizes_from_small_training_set(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs_df = read(spark, data_dir, "documents")
    labels_df = read(spark, data_dir, "labels")
    is_train = pmod(xxhash64("doc_id"), 12) == 0
    holdout_df = docs_df.join(labels_df.where(~is_train), "doc_id")
    positive_rates_df = (
        train_toxicity(docs_df, labels_df.where(is_train))
        .score(holdout_df)
        .groupBy("toxic")
        .avg("predicted")
    )
    positive_rates = dict(positive_rates_df.collect())
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.01


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = (
        queries.toxicity_scores(spark, data_dir)
        .join(read(spark, data_dir, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert (
        len(scores) == read(spark, data_dir, "documents").count()
        and scores.score.between(0, 1).all()
    )
    held_out = scores[scores.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01

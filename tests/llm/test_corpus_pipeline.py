import random
from collections import Counter

import pytest

import corpus_pipeline
from shelfcast.llm.corpus import TABLES, read
from shelfcast.sources.staging import stage
from tests.llm.support import (
    collect_by_doc_id,
    corpus,
    random_text,
    with_clashing_columns,
)
from tests.support import frame

STAGES = dict(corpus_pipeline.STAGES)
FOOTER = "a made-up footer that many documents have in common"


@pytest.fixture(scope="module")
def results(spark, small) -> dict[str, list]:
    """Return each stage's output for a corpus with one test case per stage, plus edge cases."""
    rng = random.Random(0)
    benchmark_text = read(spark, small, "benchmark").first().text
    labeled_df = read(spark, small, "documents").join(
        read(spark, small, "labels"), "doc_id"
    )
    toxic_text = (
        labeled_df.filter("toxic = 1 AND lang = 'en' AND n_chars > 3000")
        .orderBy("doc_id")
        .first()
        .text
    )
    original = random_text(rng, 200)
    texts = {
        1: toxic_text,
        2: original,
        3: original,
        4: f"{original} more",
        5: f"{random_text(rng, 50)} {benchmark_text}",
    }
    texts |= {doc_id: f"{random_text(rng, 20)}\n{FOOTER}" for doc_id in range(10, 15)}
    texts |= {
        20: None,
        21: "",
        22: random_text(rng, 20_000),
        23: "repeated row",
        None: "no id",
    }
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts.items()
    ]

    docs_df = frame(spark, TABLES["documents"], [*rows, *rows[-2:]])
    rows_by_stage = {}
    for name, stage_fn in STAGES.items():
        docs_df = stage(stage_fn(spark, with_clashing_columns(docs_df), small), name)
        assert name == "packing" or docs_df.dtypes == list(TABLES["documents"].items())
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def ids(rows: list) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_each_stage_drops_only_expected_documents(results):
    assert ids(results["toxicity"]) == Counter(
        [2, 3, 4, 5, *range(10, 15), 20, 21, 22, 23, 23, None, None]
    )
    assert ids(results["line_dedup"]) == ids(results["toxicity"])
    assert ids(results["line_dedup"]) - ids(results["jaccard_join"]) == Counter(
        [3, 4, 21, 23]
    )
    assert ids(results["jaccard_join"]) - ids(results["decontamination"]) == Counter(
        [5]
    )
    assert ids([row for row in results["packing"] if row.piece == 0]) == ids(
        results["decontamination"]
    )


def test_keeps_common_line_in_last_document_and_updates_n_chars(results):
    assert [
        row.doc_id for row in results["decontamination"] if FOOTER in (row.text or "")
    ] == [14]
    assert all(
        row.n_chars == len(row.text) for row in results["decontamination"] if row.text
    )


def test_all_stages_handle_empty_tables(spark, tmp_path):
    for table, schema in TABLES.items():
        frame(spark, schema, []).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_text_column_is_required_and_lang_is_optional(spark, tmp_path):
    frame(spark, {"doc_id": "bigint", "body": "string"}, [(1, "a")]).write.parquet(
        f"{tmp_path}/bad/documents.parquet"
    )
    with pytest.raises(ValueError, match="lacks the columns text"):
        corpus_pipeline.run(spark, f"{tmp_path}/bad")
    corpus(spark, [(1, "a")]).write.parquet(f"{tmp_path}/documents.parquet")
    assert read(spark, str(tmp_path), "documents").collect() == [
        (1, "a", None, None, None)
    ]


def test_pipeline_retains_most_documents_and_removes_duplicates(spark, tiny, tmp_path):
    texts = collect_by_doc_id(read(spark, tiny, "documents"), "text")
    output_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, tiny, str(tmp_path)).collect()
    }
    assert (
        0.6 * len(texts)
        < len(output_ids)
        == len({texts[doc_id] for doc_id in output_ids})
        < len(set(texts.values()))
    )
    assert {path.name for path in tmp_path.iterdir()} == STAGES.keys()
    assert (
        collect_by_doc_id(
            spark.read.parquet(f"{tmp_path}/decontamination"), "text"
        ).keys()
        == output_ids
    )

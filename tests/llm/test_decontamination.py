"""The benchmark questions in this file are synthetic test data."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from shelfcast.llm import queries
from shelfcast.llm.corpus import TABLES, read
from shelfcast.llm.decontamination import contamination_report, find_benchmark_items
from shelfcast.llm.templates import spaced, build_template, split_words
from tests.llm.support import (
    collect_by_doc_id,
    corpus,
    random_text,
    with_clashing_columns,
)
from tests.support import frame

QUESTION_TEMPLATE = (
    "{a} walks {x} {u} to the market and {b} walks {y} {u} to the river. "
    "How much farther than {c} does {b} walk if the path is {z} {u} long?"
)
TEMPLATE_VALUES = {
    "a": "Alice",
    "b": "Bruno",
    "c": "Alice",
    "x": "3",
    "y": "1,200.5",
    "z": "3",
    "u": "km",
}
SHORT_QUESTION = "which of these small birds cannot fly at all in winter"
NUMERIC_QUESTION = "add 1 2 3 4 5 6 7 8 9 10 11 12 13 14"


def render_question(**overrides: str) -> str:
    return QUESTION_TEMPLATE.format(**TEMPLATE_VALUES | overrides)


DOCUMENTS = {
    1: f"some words first. {render_question()} And after.",
    2: render_question(
        a="Chen", c="Chen", b="Zoë", x="seven", z="seven", y="9", u="miles"
    ),
    3: render_question().upper().replace(" ", " |\n"),
    4: render_question(a="Chen", c="Dara", b="Zoë", x="7", z="7", y="9", u="miles"),
    5: render_question(a="Chen", c="Chen", b="Chen", x="7", z="7", y="9", u="miles"),
    6: render_question(a="Chen", c="Chen", b="Zoë", x="7", z="8", y="9", u="miles"),
    7: " ".join(render_question().split()[4:17]),
    8: " ".join(render_question().split()[4:16]),
    9: f"so, {SHORT_QUESTION}?",
    10: SHORT_QUESTION.rpartition(" ")[0],
    11: NUMERIC_QUESTION,
    12: NUMERIC_QUESTION.replace(" ", " 7"),
    13: f"{random_text(random.Random(0), 50_000)} {render_question()}",
    14: "too short",
    15: None,
    16: "",
    17: render_question(x="twenty-one", z="Twenty one", y="one hundred forty two"),
    18: render_question(
        a="Chen", c="Chen", b="Zoë", x="twenty-one", z="twenty-two", y="two hundred"
    ),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, render_question()),
        (1, render_question()),
        (None, SHORT_QUESTION),
        (3, NUMERIC_QUESTION),
        (4, "too short"),
        (5, None),
        (6, ""),
    ]
    return with_clashing_columns(frame(spark, TABLES["benchmark"], items))


@pytest.fixture(scope="module")
def found(spark, benchmark) -> dict[int, tuple]:
    docs_df = with_clashing_columns(
        corpus(
            spark,
            [
                *DOCUMENTS.items(),
                (1, DOCUMENTS[1]),
                (2, "x"),
                (None, render_question()),
            ],
        )
    )
    return collect_by_doc_id(
        find_benchmark_items(docs_df, benchmark),
        "item_id",
        "start_word",
        "n_words",
        "n_changed",
    )


def test_template_replaces_words_with_typed_placeholders(spark):
    text = spaced(
        lit("The 2 trains of Émile go 3.5km, or twenty Miles; I pay $1,000 in 5 hours.")
    )
    words, template = (
        spark.range(1).select(split_words(text), build_template(text)).first()
    )
    assert (
        " ".join(words)
        == "the 2 trains of émile go 3.5 km or twenty miles i pay 1,000 in 5 hours"
    )
    assert " ".join(template) == (
        "the <number> trains of <name> go <number> <unit> or <number> <name> i pay <number> in <number> <unit>"
    )


def test_matches_verbatim_items_regardless_of_position_case_or_spacing(found):
    assert [found[doc_id] for doc_id in (1, 3, 13)] == [
        (1, 3, 30, 0),
        (1, 0, 30, 0),
        (1, 50_000, 30, 0),
    ]


def test_matches_item_with_substituted_names_numbers_and_units(found):
    assert found[2] == (1, 0, 30, 10)


def test_multiword_number_fills_one_slot(spark, found):
    assert found[17] == (1, 0, 30, 3) and 18 not in found
    text = spaced(lit("no one saw two three-legged cats or Forty-Two hundred mice"))
    template = spark.range(1).select(build_template(text)).first()[0]
    assert (
        " ".join(template)
        == "no one saw <number> <number> legged cats or <number> mice"
    )


def test_inconsistent_slot_substitutions_do_not_match(found):
    assert not {4, 5, 6} & found.keys()


def test_match_requires_13_words_or_entire_short_item(found):
    assert (found[7], found[9]) == ((1, 0, 13, 0), (None, 1, 11, 0))
    assert not {8, 10} & found.keys()


def test_item_with_mostly_slots_only_matches_verbatim(found):
    assert found[11] == (3, 0, 15, 0) and 12 not in found


def test_short_null_and_empty_rows_do_not_match(found):
    assert not {14, 15, 16, None} & found.keys()


def test_handles_empty_tables(spark, benchmark):
    assert contamination_report(corpus(spark, []), benchmark).collect() == []
    report_df = contamination_report(
        corpus(spark, [(1, render_question())]), benchmark.limit(0)
    )
    assert report_df.collect() == [(1, False, 0, 0, False)]


def test_query_flags_documents_with_13_gram_overlap(spark, small):
    def extract_ngrams(text: str) -> set:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[start:] for start in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(row.text) for row in read(spark, small, "benchmark").collect())
    )
    expected = {
        row.doc_id: bool(benchmark_ngrams & extract_ngrams(row.text))
        for row in read(spark, small, "documents").collect()
    }
    assert (
        collect_by_doc_id(queries.benchmark_contamination(spark, small), "contaminated")
        == expected
    )
    assert any(expected.values())

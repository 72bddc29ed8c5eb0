"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

SYLLABLES = [
    "ba",
    "do",
    "fé",
    "gu",
    "ki",
    "lö",
    "mi",
    "na",
    "po",
    "ru",
    "sa",
    "ti",
    "vo",
    "ze",
]

# Names of the operators' intermediate and output columns, plus one that is not a valid identifier.
CLASHING_NAMES = [
    "c0",
    "score",
    "predicted",
    "toxic",
    "N_LINES",
    "n_dropped",
    "pii_spans",
    "class_id",
    "n_links",
    "text_key",
    "fingerprint",
    "start",
    "n_tokens",
    "bucket",
    "piece",
    "item_id",
    "contaminated",
    "depth",
    "shard",
    "a.b c",
]


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return frame(spark, {"doc_id": "bigint", "text": "string"}, rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    existing_columns = {name.lower() for name in df.columns}
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CLASHING_NAMES
            if name.lower() not in existing_columns
        )
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value, or to a tuple for multiple columns. IDs must be unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

"""The documents, chat turns and key in this file are synthetic test data."""

import random

import pytest

from shelfcast.llm.cli import main
from shelfcast.llm.corpus import TABLES
from shelfcast.llm.token_store import read_tokens
from tests.llm.support import collect_by_doc_id, corpus, random_text
from tests.support import frame

DUPLICATE_TEXT = random_text(random.Random(0), 30)
TEXTS = {1: DUPLICATE_TEXT, 2: DUPLICATE_TEXT, 3: "born on March 5, 1987"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tables")
    corpus(spark, TEXTS.items()).write.parquet(f"{data_dir}/documents.parquet")
    rows_by_table = {
        "labels": [(1, 0)],
        "benchmark": [(7, DUPLICATE_TEXT)],
        "conversations": [(4, 0, "user", "> hi\nhello")],
    }
    for table, rows in rows_by_table.items():
        frame(spark, TABLES[table], rows).write.parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("command", "value", "expected"),
    [
        ("toxicity", "predicted", [0, 0, 0]),
        ("dedup-lines --min-docs 2", "n_dropped", [1, 0, 0]),
        ("dedup-strings", "size(spans)", [0, 1, 0]),
        ("near-copies --threshold 0.9", "class_id", [1, 1, 3]),
        ("fingerprint --radius 2", "n_near", [1, 1, 0]),
        ("find-benchmark", "item_id", [7, 7]),
        ("conversations", "messages.text", [["hello"]]),
        ("pack --n-buckets 1", "batch_id", [0, 0, 0]),
    ],
)
def test_command_writes_operator_output(
    spark, tables, tmp_path, command, value, expected
):
    main([*command.split(), tables, f"{tmp_path}/result"])
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert [
        row[0]
        for row in result_df.orderBy(result_df.columns[0]).selectExpr(value).collect()
    ] == expected


def test_pseudonyms_round_trip_with_same_key_file(spark, tables, tmp_path):
    (tmp_path / "key").write_text("a key made up for the tests")
    main(
        [
            "pseudonymise",
            tables,
            f"{tmp_path}/documents.parquet",
            "--key-file",
            f"{tmp_path}/key",
        ]
    )
    main(
        [
            "restore",
            str(tmp_path),
            f"{tmp_path}/restored",
            "--key-file",
            f"{tmp_path}/key",
        ]
    )
    assert (
        collect_by_doc_id(spark.read.parquet(f"{tmp_path}/documents.parquet"), "text")[
            3
        ]
        != TEXTS[3]
    )
    assert (
        collect_by_doc_id(spark.read.parquet(f"{tmp_path}/restored"), "text") == TEXTS
    )


def test_tokenize_does_not_overwrite_existing_store(spark, tables, tmp_path):
    command = ["tokenize", tables, f"{tmp_path}/store", "--end-id", "2"]
    main(command)
    with pytest.raises(FileExistsError):
        main(command)
    assert (
        collect_by_doc_id(read_tokens(spark, f"{tmp_path}/store"), "start").keys()
        == TEXTS.keys()
    )

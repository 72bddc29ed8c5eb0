import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfcast.llm import queries, queries_sql
from shelfcast.llm.line_dedup import drop_common_lines
from shelfcast.llm.perfect_hash import PerfectHash
from tests.llm.support import (
    collect_by_doc_id,
    corpus,
    get_executed_plan,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, run_sql

PROBE_CONFIGS = {
    "in place": {"shard_slots": 4},
    "at the shards": {"shard_slots": 4, "max_broadcast_bytes": -1},
}


def brute_force(rows: list[tuple]) -> Counter:
    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)] |= {doc_id} - {None}
    max_id_by_common_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    result = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or max_id_by_common_line.get(normalize_line(line), doc_id) == doc_id
        ]
        result[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


@pytest.mark.parametrize("count", [0, 1, 2, 65, 20_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.words.nbytes * 8 <= 4 * count + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_line_length_and_document_frequency_thresholds(spark):
    long_line = "é" * 40
    short_line = "é" * 39
    rare_line = "x" * 40
    rows = [
        (n, f"{long_line}\n{short_line}\n{rare_line}\n{rare_line}") for n in range(4)
    ] + [(9, f"{long_line}\n{short_line}\n{long_line}")]
    result_df = drop_common_lines(corpus(spark, [*rows, (10, "É" * 40)]))
    assert "Exchange" not in get_executed_plan(
        result_df
    ) and "Join" not in get_executed_plan(result_df)
    expected = dict.fromkeys(
        range(4), (f"{short_line}\n{rare_line}\n{rare_line}", 4, 1)
    )
    assert collect_by_doc_id(result_df, "text", "n_lines", "n_dropped") == {
        **expected,
        9: (rows[4][1], 3, 0),
        10: ("É" * 40, 1, 0),
    }


@pytest.mark.parametrize("probing", PROBE_CONFIGS)
def test_edge_cases_match_brute_force(spark, probing):
    rng = random.Random(1)
    line_pool = [random_text(rng, rng.randint(3, 12)) for _ in range(60)]
    formatters = [
        str,
        str.capitalize,
        " {}\r".format,
        "\v\t{}\f".format,
        "{} ".format,
        lambda _: "",
    ]
    rows = [
        (
            n - 20,
            "\n".join(
                rng.choice(formatters)(rng.choice(line_pool)) for _ in range(n % 13)
            ),
        )
        for n in range(90)
    ]
    long_text = "\n".join([random_text(rng, 50_000), *line_pool * 50])
    rows += [
        (100, None),
        (101, "\n\n"),
        (None, long_text),
        (-99, long_text),
        *[rows[12]] * 6,
        (rows[12][0], line_pool[0]),
    ]
    actual = drop_common_lines(
        with_clashing_columns(corpus(spark, rows)), **PROBE_CONFIGS[probing]
    ).collect()
    assert Counter(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in actual
    ) == brute_force(rows)
    assert sum(row.n_dropped for row in actual) > 100 and actual[0].shard == "extra"


@pytest.mark.parametrize("probing", PROBE_CONFIGS)
def test_handles_empty_table(spark, probing):
    assert (
        drop_common_lines(corpus(spark, []), **PROBE_CONFIGS[probing]).collect() == []
    )


def test_query_matches_reference_sql(spark, small):
    assert_same_rows(
        queries.line_dedup(spark, small), run_sql(small, queries_sql.LINE_DEDUP)
    )

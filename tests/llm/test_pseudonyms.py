"""All numbers, dates, addresses and keys in this file are synthetic test data or published sample values."""

import random
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.corpus import read
from shelfcast.llm.feistel import FeistelCipher
from shelfcast.llm.pseudonyms import (
    PII_FORMATS,
    Pseudonymiser,
    luhn_remainder,
    pseudonymise,
)
from tests.llm.support import (
    collect_by_doc_id,
    corpus,
    get_executed_plan,
    random_text,
    with_clashing_columns,
)

KEY = b"a key made up for the tests"
FORWARD, BACKWARD = (
    Pseudonymiser(FeistelCipher(KEY, inverse), PII_FORMATS) for inverse in (False, True)
)

VALUES = [
    ("card", "4111 1111 1111 1111"),
    ("card", "378282246310005"),
    ("account", "4111111111111112"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("ssn", "123-45-6789"),
    ("date", "2024-02-29"),
    ("date", "31.12.1999"),
    ("date", "12/31/1999"),
    ("date", "3/5/1987"),
    ("date", "5.11.1987"),
    ("date", "March 5, 1987"),
    ("date", "29 February 2024"),
    ("date", "05-May-1987"),
    ("ipv4", "192.0.2.17"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "+44 20 7946 0958"),
    ("email", "Jo.Doe7@mail.example.com"),
    ("hex_key", "0123456789abcdef0123456789abcdef"),
]


def pseudonymize_value(value: str) -> str:
    return FORWARD.rewrite(value)[0]


def get_format_mask(value: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_cipher_is_invertible_permutation(size):
    ciphertexts = [
        FeistelCipher(KEY).permute(value, size, "t") for value in range(size)
    ]
    assert sorted(ciphertexts) == list(range(size))
    assert [
        FeistelCipher(KEY, inverse=True).permute(ciphertext, size, "t")
        for ciphertext in ciphertexts
    ] == list(range(size))


def test_cipher_depends_on_key_and_tweak_and_rejects_short_keys():
    ciphertexts = {
        FeistelCipher(key).permute(7, 10**12, tweak)
        for key in (KEY, KEY + b"!")
        for tweak in "ab"
    }
    assert len(ciphertexts) == 4
    with pytest.raises(ValueError, match="16 bytes"):
        FeistelCipher(b"short")


@pytest.mark.parametrize(("kind", "value"), VALUES)
def test_pseudonym_preserves_kind_and_format_and_is_reversible(kind, value):
    text, spans = FORWARD.rewrite(f"é {value}, so")
    assert spans == [(kind, 2, 2 + len(value))]
    assert value not in text and get_format_mask(text) == get_format_mask(
        f"é {value}, so"
    )
    assert BACKWARD.rewrite(text) == (f"é {value}, so", spans)


def test_pseudonyms_pass_checksum_and_date_validation():
    iban = pseudonymize_value("DE89370400440532013000")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert (
        luhn_remainder("79927398713")
        == 0
        == luhn_remainder(pseudonymize_value("4111111111111111"))
    )
    assert 1900 <= date.fromisoformat(pseudonymize_value("2024-02-29")).year < 2100


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymize_value("4111-1111-1111-1111").replace(
        "-", ""
    ) == pseudonymize_value("4111111111111111")
    assert pseudonymize_value("31.12.1999") == date.fromisoformat(
        pseudonymize_value("1999-12-31T08:00")[:10]
    ).strftime("%d.%m.%Y")
    assert re.sub(
        r"\D", "", pseudonymize_value("+1 (202) 555-0143")
    ) == "1" + pseudonymize_value("202-555-0143").replace("-", "")
    assert pseudonymize_value("JO@EXAMPLE.COM").lower() == pseudonymize_value(
        "jo@example.com"
    )


def test_variable_width_dates_preserve_format():
    for date_strings in (
        {
            f"{month}/{day}/{year}"
            for month in range(1, 10)
            for day in (1, 9)
            for year in (1900, 2099)
        },
        {
            f"{day} {month} 2001"
            for day in range(1, 31)
            for month in ("May", "June", "September")
        },
    ):
        pseudonyms = {
            original: pseudonymize_value(original) for original in date_strings
        }
        assert all(
            get_format_mask(pseudonym) == get_format_mask(original)
            and BACKWARD.rewrite(pseudonym)[0] == original
            for original, pseudonym in pseudonyms.items()
        )
    assert pseudonymize_value("31 Dec 1999") == date.fromisoformat(
        pseudonymize_value("1999-12-31")
    ).strftime("%d %b %Y")
    assert (
        pseudonymize_value("February 30, 2020 or 13/1/2020")
        == "February 30, 2020 or 13/1/2020"
    )


@pytest.mark.parametrize(
    "text",
    [
        "2023-02-29",
        "1850-01-01",
        "666-12-3456",
        "256.1.1.1",
        "1.2.3.4.5",
        "DE00370400440532013000",
        "v2.0, 42",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert FORWARD.rewrite(text) == (text, [])


@settings(deadline=None, database=None)
@given(st.text("0123456789aF+-.()/@ é٣", max_size=80))
def test_preserves_format_of_arbitrary_text(text):
    assert get_format_mask(pseudonymize_value(text)) == get_format_mask(text)


def test_handles_edge_cases_and_preserves_columns_without_shuffle(spark):
    long_text = random_text(random.Random(0), 60_000) + " 123-45-6789"
    rows = [
        (1, None),
        (2, ""),
        (None, "123-45-6789"),
        (3, long_text),
        (4, "123-45-6789"),
        (4, "123-45-6789"),
    ]
    result_df = pseudonymise(with_clashing_columns(corpus(spark, rows)), KEY)
    assert "Exchange" not in get_executed_plan(result_df)
    expected = [
        (
            doc_id,
            text and text.replace("123-45-6789", pseudonymize_value("123-45-6789")),
        )
        for doc_id, text in rows
    ]
    actual = result_df.collect()
    assert [(row.doc_id, row.text) for row in actual] == expected
    assert [len(row.pii_spans) for row in actual] == [0, 0, 1, 1, 1, 1] and actual[0][
        "a.b c"
    ] == "extra"
    assert [
        (row.doc_id, row.text)
        for row in pseudonymise(result_df, KEY, restore=True).collect()
    ] == rows
    assert pseudonymise(corpus(spark, []), KEY).collect() == []


def test_replaces_only_selected_pii_kinds(spark):
    result_df = pseudonymise(
        corpus(spark, [(1, "2020-01-01 123-45-6789")]), KEY, kinds=["ssn"]
    )
    assert result_df.first().text == "2020-01-01 " + pseudonymize_value("123-45-6789")
    with pytest.raises(ValueError, match="kinds"):
        pseudonymise(result_df, KEY, kinds=["shoe size"])


def test_query_replaces_all_pii_values(spark, small):
    before = collect_by_doc_id(read(spark, small, "documents"), "text")
    after = collect_by_doc_id(queries.pseudonymised_documents(spark, small), "text")
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
    )
    pii_values = [
        (doc_id, value)
        for doc_id, text in before.items()
        for value in pii_pattern.findall(text)
    ]
    assert pii_values and not [
        value for doc_id, value in pii_values if value in after[doc_id]
    ]
    assert all(
        after[doc_id] == text
        for doc_id, text in before.items()
        if not re.search(r"\d", text)
    )

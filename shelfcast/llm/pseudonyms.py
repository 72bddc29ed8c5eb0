"""Format-preserving pseudonymisation of PII such as account numbers, dates and addresses.

Each valid value is ranked among all valid values of its format, the rank is permuted under a secret key, and the
value at the new rank is written in the original layout. This needs no lookup table or shuffle: equal values get the
same pseudonym in every document, and distinct values get distinct pseudonyms.
"""

import math
import re
import string
from collections.abc import Callable, Collection, Sequence
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.corpus import append_computed_columns
from shelfcast.llm.feistel import FeistelCipher

FIRST_DAY = date(1900, 1, 1)
END_DAY = date(2100, 1, 1)

# English month names, and the supported date patterns mapped to their field order.
MONTHS = "January February March April May June July August September October November December".split()
SHORT_MONTHS = [name[:3] for name in MONTHS]
MONTH = f"(?:{'|'.join([*MONTHS, *SHORT_MONTHS])})"
DATE_LAYOUTS = {
    r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d": ("year", "month", "day"),
    rf"\d\d?(?:\.\d\d?\.| {MONTH} |-{MONTH}-)\d{{4}}": ("day", "month", "year"),
    rf"(?:\d\d?/\d\d?/|{MONTH} \d\d?,? )\d{{4}}": ("month", "day", "year"),
}

# Valid values for each part of a social security number, and for IPv4 octets by digit count.
SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
HEX_ALPHABETS = (string.digits, "abcdef", "ABCDEF")

SPAN_ARROW_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
OUTPUT_SCHEMA = {
    "text": "string",
    "pii_spans": "array<struct<kind:string,start:int,end:int>>",
}


def _permute_parts(
    cipher: FeistelCipher, parts: Sequence, domains: Sequence[Sequence], tweak: str
) -> list | None:
    """Permute a tuple within the Cartesian product of ``domains``. Return None if a part is outside its domain."""
    if not all(part in domain for part, domain in zip(parts, domains)):
        return None
    rank = 0
    for part, domain in zip(parts, domains):
        rank = rank * len(domain) + domain.index(part)
    rank = cipher.permute(rank, math.prod(map(len, domains)), tweak)
    permuted = []
    for domain in reversed(domains):
        rank, index = divmod(rank, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]


def _permute_characters(
    cipher: FeistelCipher, value: str, alphabets: Sequence[str], tweak: str
) -> str:
    """Encrypt a string, keeping each character in its alphabet. Characters outside ``alphabets`` are unchanged."""
    domains = [
        next((alphabet for alphabet in alphabets if char in alphabet), char)
        for char in value
    ]
    return "".join(_permute_parts(cipher, value, domains, tweak))


def luhn_remainder(number: str) -> int:
    """Return the Luhn sum of a string's digits modulo 10, which is 0 for a valid card number."""
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def _permute_preserving_luhn(cipher: FeistelCipher, value: str) -> str:
    remainder = luhn_remainder(value)
    payload = _permute_characters(
        cipher, value[:-1], [string.digits], f"luhn {remainder}"
    )
    return payload + str((remainder - luhn_remainder(payload + "0")) % 10)


def _permute_card(cipher: FeistelCipher, value: str) -> str | None:
    return (
        _permute_preserving_luhn(cipher, value) if luhn_remainder(value) == 0 else None
    )


def _permute_account(cipher: FeistelCipher, value: str) -> str | None:
    return (
        _permute_preserving_luhn(cipher, value) if luhn_remainder(value) != 0 else None
    )


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits that follow the country code in a valid IBAN."""
    number = int(
        "".join(str(int(char, 36)) for char in f"{account}{country}00" if char != " ")
    )
    return f"{98 - number % 97:02d}"


def _permute_iban(cipher: FeistelCipher, value: str) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if check_digits != iban_check_digits(country, account):
        return None
    account = _permute_characters(cipher, account, ALPHABETS, f"iban {country}")
    return country + iban_check_digits(country, account) + account


def _permute_ssn(cipher: FeistelCipher, value: str) -> str | None:
    parts = _permute_parts(
        cipher, [int(part) for part in value.split("-")], SSN_PARTS, "ssn"
    )
    return parts and "{:03d}-{:02d}-{:04d}".format(*parts)


def _permute_ipv4(cipher: FeistelCipher, value: str) -> str | None:
    octets = value.split(".")
    parts = _permute_parts(
        cipher,
        [int(octet) for octet in octets],
        [OCTETS_BY_WIDTH[len(octet)] for octet in octets],
        "ipv4",
    )
    return parts and ".".join(map(str, parts))


def _permute_phone(cipher: FeistelCipher, value: str) -> str | None:
    """Replace only the last ten digits, so a number gets the same pseudonym with or without a country code."""
    digit_positions = [index for index, char in enumerate(value) if char.isdigit()]
    if not 8 <= len(digit_positions) <= 15:
        return None
    start = digit_positions[max(len(digit_positions) - 10, value.startswith("+"))]
    return value[:start] + _permute_characters(
        cipher, value[start:], [string.digits], "phone"
    )


def _format_date_field(field: str, number: int) -> str:
    if field.isdigit():
        return str(number).zfill(len(field))
    return (SHORT_MONTHS if len(field) == 3 else MONTHS)[number - 1]


def _permute_date(cipher: FeistelCipher, value: str) -> str | None:
    """Pseudonymise a date consistently across all layouts wide enough for the result.

    For narrower layouts, such as a single-digit day, cycle walking repeats the permutation until the result fits,
    which keeps the mapping one-to-one within that layout. Full month names therefore keep their length, so August
    and September map to themselves.
    """
    field_order = next(
        order for pattern, order in DATE_LAYOUTS.items() if re.fullmatch(pattern, value)
    )
    tokens = re.split(r"(\w+)", value)
    fields = tokens[1::2]
    field_values = (
        int(field) if field.isdigit() else SHORT_MONTHS.index(field[:3]) + 1
        for field in fields
    )
    try:
        day = date(**dict(zip(field_order, field_values)))
    except ValueError:
        return None
    if not FIRST_DAY <= day < END_DAY:
        return None
    while True:
        day = FIRST_DAY + timedelta(
            cipher.permute((day - FIRST_DAY).days, (END_DAY - FIRST_DAY).days, "date")
        )
        tokens[1::2] = [
            _format_date_field(field, getattr(day, name))
            for field, name in zip(fields, field_order)
        ]
        if all(len(new) == len(old) for new, old in zip(tokens[1::2], fields)):
            return "".join(tokens)


def _permute_email(cipher: FeistelCipher, value: str) -> str:
    """Pseudonymise everything but the top-level domain. The mapping is case-insensitive and preserves case."""
    prefix, _, tld = value.rpartition(".")
    permuted = _permute_characters(cipher, prefix.lower(), ALPHABETS, "email")
    return (
        "".join(
            new.upper() if old.isupper() else new for old, new in zip(prefix, permuted)
        )
        + "."
        + tld
    )


def _permute_hex_key(cipher: FeistelCipher, value: str) -> str:
    return _permute_characters(cipher, value, HEX_ALPHABETS, "hex key")


LONG_NUMBER_PATTERN = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"

# Maps each PII kind to its regex and a function that validates and pseudonymises a match. The first valid match wins.
PII_FORMATS: dict[str, tuple[str, Callable[[FeistelCipher, str], str | None]]] = {
    "email": (
        r"\w[\w.%+-]{0,63}+@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    "iban": (r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?", _permute_iban),
    "hex_key": (r"[\da-fA-F]{32,128}", _permute_hex_key),
    "card": (LONG_NUMBER_PATTERN, _permute_card),
    "account": (LONG_NUMBER_PATTERN, _permute_account),
    "ssn": (r"\d{3}-\d\d-\d{4}", _permute_ssn),
    "date": ("|".join(DATE_LAYOUTS), _permute_date),
    "ipv4": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _permute_ipv4),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ ().-]{0,2}\d){7,14}",
        _permute_phone,
    ),
}

# A match must not be adjacent to a letter or digit, except that a date may be followed by an ISO time component.
BEFORE = r"(?<![A-Za-z\d])"
AFTER = r"(?:(?![A-Za-z\d])|(?=T\d\d:))"

# Every PII format contains a match for this pattern, so texts without one can be skipped.
PREFILTER_PATTERN = r"[0-9@]|[a-fA-F]{32}"


class Pseudonymiser:
    """Replaces the selected kinds of PII with pseudonyms, one text at a time."""

    def __init__(self, cipher: FeistelCipher, kinds: Collection[str]):
        if not kinds or set(kinds) - set(PII_FORMATS):
            raise ValueError(f"kinds must be some of {', '.join(PII_FORMATS)}")
        self.cipher = cipher
        self.formats = [
            (kind, re.compile(f"(?:{pattern}){AFTER}", re.ASCII), permute_fn)
            for kind, (pattern, permute_fn) in PII_FORMATS.items()
            if kind in kinds
        ]
        combined_pattern = "|".join(regex.pattern for _, regex, _ in self.formats)
        self.candidate = re.compile(f"{BEFORE}(?:{combined_pattern})", re.ASCII)

    def _pseudonym_at(self, text: str, start: int) -> tuple[str, str] | None:
        for kind, regex, permute_fn in self.formats:
            if (match := regex.match(text, start)) and (
                pseudonym := permute_fn(self.cipher, match[0])
            ):
                return kind, pseudonym
        return None

    def rewrite(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """Return the pseudonymised text and a (kind, start, end) span for each replacement."""
        chunks, spans, copy_pos, search_pos = [], [], 0, 0
        while candidate := self.candidate.search(text, search_pos):
            start = candidate.start()
            search_pos = start + 1
            if replacement := self._pseudonym_at(text, start):
                kind, pseudonym = replacement
                chunks += [text[copy_pos:start], pseudonym]
                copy_pos = search_pos = start + len(pseudonym)
                spans.append((kind, start, copy_pos))
        return "".join([*chunks, text[copy_pos:]]), spans

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
        results = [
            self.rewrite(text) if hit else (text, [])
            for text, hit in zip(texts.to_pylist(), prefilter_mask)
        ]
        rewritten, spans = zip(*results)
        return [
            pa.array(rewritten, texts.type),
            pa.array(spans, pa.list_(SPAN_ARROW_TYPE)),
        ]


def pseudonymise(
    docs: DataFrame,
    key: bytes,
    kinds: Collection[str] = tuple(PII_FORMATS),
    restore: bool = False,
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms of the same length and layout, and add ``pii_spans``.

    Spans are zero-based, end-exclusive code point offsets. A pseudonym passes the same validation as its original:
    the Luhn checksum for ``card``, check digits for ``iban``, range checks for ``ssn`` and ``ipv4``, and a valid
    calendar day from 1900 to 2099 for ``date``. An ``account`` is a card-like number that fails the Luhn check; its
    Luhn remainder is preserved. Other invalid values are unchanged. Set ``restore`` with the same key to recover the
    original values.

    All rows and other columns are preserved, regardless of ids or duplicates; an existing ``pii_spans`` column is
    overwritten. Null and empty texts are unchanged and have no spans. Texts are never truncated. Empty input returns
    an empty DataFrame.
    """
    pseudonymiser = Pseudonymiser(FeistelCipher(key, inverse=restore), kinds)
    return append_computed_columns(docs, ["text"], OUTPUT_SCHEMA, lambda: pseudonymiser)

"""Split a message into its author's own text and the quoted passages at each nesting level."""

import re
from collections.abc import Iterable
from functools import cache
from itertools import groupby
from operator import itemgetter

import xxhash

QUOTE_MARKS = re.compile(r"[ \t>]*")
ATTRIBUTION = re.compile(r"\b(?:wrote|writes|said|schrieb|a écrit|escribió) ?:\s*$")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n\s*\n")
WORD = re.compile(r"\w+")


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return (quote level, content) for each line, stripping quote markers and dropping attribution lines."""
    lines, next_level = [], 0
    for line in reversed(text.split("\n")):
        prefix = QUOTE_MARKS.match(line)[0]
        level = prefix.count(">")
        content = line[len(prefix) :] if level else line
        if not (level < next_level and ATTRIBUTION.search(content)):
            lines.append((level, content))
        if content.strip():
            next_level = level
    return lines[::-1]


def strip_quotes(text: str) -> str:
    """Remove quoted lines and their attribution lines, leaving only the author's own text."""
    return "\n".join(
        content for level, content in parse_quote_levels(text) if not level
    ).strip()


def _hash_passages(lines: tuple[str, ...]) -> list[tuple[int, int]]:
    passages = {*lines, *SENTENCE_END.split("\n".join(lines))}
    normalised = (" ".join(WORD.findall(passage.casefold())) for passage in passages)
    return [
        (xxhash.xxh3_64_intdigest(text.encode()) - 2**63, len(text))
        for text in normalised
        if text
    ]


def extract_passages(texts: Iterable[str]) -> list[list[tuple[int, int, int]]]:
    """Return each text's distinct passages as (quote level, hash, length), where level 0 is unquoted text.

    Passages include both sentences, which are robust to re-wrapping, and lines, which need no punctuation. They are
    normalised to case-folded words before hashing. Hashes are cached, so a block shared by several texts is hashed once.
    """
    cached_hashes = cache(_hash_passages)

    def extract_from_text(text: str) -> list[tuple[int, int, int]]:
        blocks = groupby(parse_quote_levels(text), itemgetter(0))
        return list(
            {
                (level, *entry)
                for level, block in blocks
                for entry in cached_hashes(tuple(line for _, line in block))
            }
        )

    return [extract_from_text(text) for text in texts]

"""Column expressions that split text into words and build templates with typed placeholders."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, regexp_replace, split, trim

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words. "One" only matches inside a multi-word number, since it is usually a pronoun.
DIGIT_WORDS = "two three four five six seven eight nine".split()
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
SCALES = "hundred thousand million billion".split()
NUMBER_WORDS = ["zero", *DIGIT_WORDS, *TEENS, *TENS, *SCALES]

# Units of length, speed, mass, volume, time, currency, etc. Matched after a number, with an optional plural suffix.
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot feet ft yard mile
    mph kph mg g kg milligram gram kilogram ton tonne ounce oz pound lb ml l milliliter millilitre liter litre gallon
    pint cup second sec minute min hour hr h day week month year dollar cent euro yen rupee usd eur gbp
    percent degree volt watt joule calorie byte kb mb gb
""".split()

# English words that often start a sentence. Any other capitalised word may be a name.
SENTENCE_STARTERS = """
    A After All An And Are As At Before But By Calculate Can Did Do Does During Each Every Find For From Given He Her
    His How If In Is It Its Let No Not Now Of On One Or She Since So Solve Some Suppose That The Their Then There These
    They This Those To We What When Where Which While Who Why With You
""".split()

# Non-alphanumeric characters separate words, except for a period or comma between digits.
_GAP = r"[^\p{L}\p{M}\p{N}](?<!\d[.,](?=\d))[^\p{L}\p{M}\p{N}]*+"
_UNIT = f"(?:{'|'.join(UNITS)})(?:e?s)?"
_NUMBER = rf"(?:\d[\d.,]*+|(?:{'|'.join(NUMBER_WORDS)}|one(?=-))(?:-[a-z-]++)?)"
_NOT_NAMES = "|".join([*SENTENCE_STARTERS, *map(str.capitalize, NUMBER_WORDS)])


def _number_space_pattern() -> str:
    """Build a regex matching the spaces inside a multi-word number. Cheap single-letter checks run first."""
    digit, tens, scale, number = (
        f"(?i:{'|'.join(words)})"
        for words in (["one", *DIGIT_WORDS], TENS, SCALES, ["one", *NUMBER_WORDS])
    )
    after_tens = f"(?<=[tT][yY] )(?<= {tens} )(?={digit} )"
    before_scale = f"(?=[hHtTmMbB].[nNoOlL])(?={scale} )(?<= {number} )"
    after_scale = f"(?<=[eEnNoO][dDnN] )(?<= {scale} )(?={number} )"
    return f" (?:{after_tens}|{before_scale}|{after_scale})"


def spaced(text: Column) -> Column:
    """Normalise text to space-separated words, with a leading and a trailing space.

    Units are split from their numbers. Multi-word numbers are hyphenated so that each becomes a single token.
    """
    words = regexp_replace(concat(lit(" "), text, lit(" ")), _GAP, " ")
    words = regexp_replace(words, _number_space_pattern(), "-")
    return regexp_replace(words, rf" (\d[\d.,]*+)(?=(?i:{_UNIT}) )", " $1 ")


def split_words(spaced_text: Column) -> Column:
    """Split the output of ``spaced`` into an array of lowercase words."""
    return split(trim(lower(spaced_text)), " ")


def build_template(spaced_text: Column) -> Column:
    """Return the same array as ``split_words``, with each name, number and unit replaced by a placeholder."""
    text = regexp_replace(
        spaced_text,
        rf" (?=\p{{Lu}})(?!(?:{_NOT_NAMES}) ).[\p{{Ll}}\p{{M}}]++(?= )",
        f" {NAME}",
    )
    text = regexp_replace(lower(text), f" {_NUMBER}(?= )", f" {NUMBER}")
    return split(
        trim(regexp_replace(text, f"{NUMBER} {_UNIT}(?= )", f"{NUMBER} {UNIT}")), " "
    )

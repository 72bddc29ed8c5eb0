"""Benchmark items in a corpus, also with other numbers, names and units, found with built-in functions only.

Items and documents are reduced to templates. Every window of every document's template is hashed and joined to the
items' windows, which says where an item may lie in a document. Only those documents are read again, to compare the
words one by one and to check that the slots were refilled consistently.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count_distinct,
    explode,
    flatten,
    forall,
    get,
    least,
    lit,
    lower,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.corpus import broadcast_if_small, select_texts
from shelfcast.llm.templates import NAME, spaced, build_template, split_words
from shelfcast.sources.staging import stage

# Some 300 MB as a hash table, or about 50,000 items. The windows of a larger benchmark are joined by a shuffle.
MAX_BROADCAST_WINDOWS = 4_000_000


def _prepare_benchmark_items(benchmark: DataFrame, window: int) -> DataFrame:
    """The distinct items with their words and two templates: as written, and for text in which no name stands out."""
    items = benchmark.select("item_id", spaced(col("text")).alias("spaced")).distinct()
    items = items.select(
        "item_id",
        xxhash64("item_id", "spaced").alias("item_key"),
        split_words(col("spaced")).alias("item_words"),
        build_template(col("spaced")).alias("item_template"),
        build_template(lower("spaced")).alias("caseless_template"),
    )
    return stage(items.filter(size("item_words") >= window), "benchmark-items")


def _explode_windows(rows: DataFrame, window: int) -> DataFrame:
    """One row per window of ``template``, with its place from 0 and its hash."""
    last = size("template") - window
    placed = rows.withColumn("place", explode(when(last >= 0, sequence(lit(0), last))))
    return placed.withColumn(
        "window_hash", xxhash64(F.slice("template", col("place") + 1, window))
    )


def _find_alignments(corpus: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """For each document and item that share a window, the ``shift``: the word at which the item would begin."""
    templates = items.select(
        "item_key",
        explode(F.array("item_template", "caseless_template")).alias("template"),
    )
    known = _explode_windows(templates, window).select(
        "window_hash",
        "item_key",
        col("place").alias("item_place"),
        size("template").alias("item_length"),
    )
    known = broadcast_if_small(
        stage(known.distinct(), "benchmark-windows"), MAX_BROADCAST_WINDOWS
    )
    seen = _explode_windows(
        corpus.select("doc_id", build_template(spaced(col("text"))).alias("template")),
        window,
    )
    shift = (col("place") - col("item_place")).alias("shift")
    return (
        seen.join(known, "window_hash")
        .select("doc_id", "item_key", "item_length", shift)
        .distinct()
    )


def _with_aligned_word_pairs(
    corpus: DataFrame, items: DataFrame, alignments: DataFrame
) -> DataFrame:
    """Each alignment with ``pairs``: for every word of the item, what stands in its place in the document."""
    suspects = corpus.join(
        broadcast_if_small(alignments.select("doc_id")), "doc_id", "left_semi"
    ).distinct()
    suspects = suspects.select("doc_id", spaced(col("text")).alias("spaced"))
    arrays = {
        "words": split_words(col("spaced")),
        "template": build_template(col("spaced")),
    }
    aligned = suspects.withColumns(arrays).drop("spaced").join(alignments, "doc_id")

    def excerpt(array: str) -> Column:
        places = sequence("shift", col("shift") + col("item_length") - 1)
        return transform(places, lambda place: get(array, place))

    def pair(original: Column, place: Column) -> Column:
        token = get("item_template", place)
        found = get("words", place)
        fits = original.eqNullSafe(found) | token.eqNullSafe(get("template", place))
        fields = {
            "place": place,
            "token": token,
            "original": original,
            "found": found,
            "fits": fits,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    aligned = aligned.withColumns({array: excerpt(array) for array in arrays}).join(
        items, "item_key"
    )
    return aligned.select(
        "doc_id", "item_id", "shift", transform("item_words", pair).alias("pairs")
    )


def _pairs_in_matching_windows(
    window: int, holds: Callable[[Column], Column]
) -> Column:
    """A generator of one array: the pairs that lie in a whole window of pairs for which a condition holds.

    As a plain column, the optimiser would copy the expression into every condition on it.
    """
    windows = transform(
        sequence(lit(1), size("pairs") - window + 1),
        lambda at: F.slice("pairs", at, window),
    )
    return explode(
        F.array(
            array_distinct(
                flatten(F.filter(windows, lambda pairs: forall(pairs, holds)))
            )
        )
    )


def _is_consistent_substitution(slots: Column) -> Column:
    """Whether each value of the item became one value wherever it recurs, and different names stayed different."""

    def distinct(pairs: Column, *fields: str) -> Column:
        return size(
            array_distinct(
                transform(
                    pairs, lambda pair: concat_ws(" ", *(pair[f] for f in fields))
                )
            )
        )

    names = F.filter(slots, lambda pair: pair["token"] == NAME)
    is_function = distinct(slots, "original") == distinct(slots, "original", "found")
    return is_function & (distinct(names, "original") == distinct(names, "found"))


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_words: int = 13
) -> DataFrame:
    """One row per occurrence of an item: ``doc_id``, ``item_id``, ``start_word``, ``n_words`` and ``n_changed``.

    ``benchmark`` has ``item_id`` and ``text``. Case, punctuation and spacing are ignored. An occurrence is made of
    runs of ``window`` or more words that fit the item's template, ``n_words`` in all, of which ``n_changed`` are slots
    with another value. It counts if ``min_words`` of them, or all of a shorter item, lie in runs without any change.
    It also counts if that many fit, at least half of them are not slots, and the slots are consistent.

    Items with fewer than ``window`` words, null and empty ones too, cannot be told from common phrases and match
    nothing. Documents with a null id are not searched; null and empty texts hold nothing; long ones are searched
    whole. Repeated items and documents count once, and rows that share an id are all searched under it. Other columns
    are ignored. An empty table on either side gives an empty table.
    """
    corpus = select_texts(docs).filter(col("doc_id").isNotNull())
    items = _prepare_benchmark_items(benchmark, window)
    found = _with_aligned_word_pairs(
        corpus,
        items,
        stage(_find_alignments(corpus, items, window), "benchmark-alignments"),
    )
    found = found.withColumn(
        "covered", _pairs_in_matching_windows(window, lambda pair: pair["fits"])
    )
    found = found.withColumn(
        "verbatim",
        _pairs_in_matching_windows(
            window, lambda pair: pair["found"] == pair["original"]
        ),
    )
    slots = F.filter("covered", lambda pair: pair["token"] != pair["original"])
    n_words = size("covered")
    n_changed = size(
        F.filter("covered", lambda pair: pair["found"] != pair["original"])
    )
    needed = least(lit(min_words), size("pairs"))
    refilled = (
        (n_words >= needed)
        & (2 * size(slots) <= n_words)
        & _is_consistent_substitution(slots)
    )
    return found.filter((size("verbatim") >= needed) | refilled).select(
        "doc_id",
        "item_id",
        (col("shift") + get("covered", 0)["place"]).alias("start_word"),
        n_words.alias("n_words"),
        n_changed.alias("n_changed"),
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``contaminated``, ``n_items``, ``n_words`` and ``reparameterised``.

    These sum up the id's occurrences from ``find_benchmark_items``; the last says whether any has a changed slot.
    """
    totals = find_benchmark_items(docs, benchmark, **options).groupBy("doc_id")
    totals = totals.agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.sum("n_words").alias("n_words"),
        F.max("n_changed").alias("n_changed"),
    )
    joined = (
        select_texts(docs)
        .join(totals, "doc_id", "left")
        .fillna(0, ["n_items", "n_words", "n_changed"])
    )
    contaminated = col("n_items") > 0
    changed = col("n_changed") > 0
    return joined.select(
        "doc_id",
        contaminated.alias("contaminated"),
        "n_items",
        "n_words",
        changed.alias("reparameterised"),
    )

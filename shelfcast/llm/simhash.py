"""SimHash fingerprints and their neighbours in Hamming distance, with built-in functions only.

The fingerprint is Charikar's (2002). The search is that of Manku, Jain and Das Sarma (2007): two fingerprints that
differ in at most r bits agree in all but r blocks, so one table for each choice of the other blocks finds them all.
A table's permutation would move its blocks to the front; masking the rest gives the same buckets.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    inline_outer,
    least,
    length,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.operators.frames import join_lookup
from shelfcast.sources.staging import stage

BITS = 64
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# A term is coded as 60 bits of hash and 4 of length, so that a text's terms can be sorted as plain numbers.
LENGTH_BITS = 4
FULL_WEIGHT_LENGTH = 10


def _extract_weighted_terms(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct term of each text, with its ``hash`` and ``weight``; for no terms, one with nulls."""

    def code(term: Column) -> Column:
        return shiftleft(xxhash64(term), LENGTH_BITS).bitwiseOR(
            least(length(term), lit(FULL_WEIGHT_LENGTH))
        )

    def run_end(value: Column, place: Column) -> Column:
        return when(~value.eqNullSafe(get("codes", place + 1)), place)

    def run(end: Column, number: Column) -> Column:
        uses = end - coalesce(get("ends", number - 1), lit(-1))
        return struct(get("codes", end).alias("code"), uses.alias("uses"))

    terms = regexp_extract_all(lower("text"), lit(TERM_PATTERN), 0)
    rows = docs.select(*keys, sort_array(transform(terms, code)).alias("codes"))
    rows = rows.withColumn("ends", array_compact(transform("codes", run_end)))
    rows = rows.select(*keys, transform("ends", run).alias("runs")).select(
        *keys, inline_outer("runs")
    )
    weight = col("code").bitwiseAND((1 << LENGTH_BITS) - 1) * (
        16 * (1 + log("uses"))
    ).cast("bigint")
    return rows.select(*keys, xxhash64("code").alias("hash"), weight.alias("weight"))


def fingerprints(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keys`` of each text and its 64-bit ``fingerprint``, which depends on nothing but the text.

    Terms are lower-cased runs of letters and digits. Each votes for the bits of its hash and against the others, with
    a weight that grows with the logarithm of its count and with its length, since short words say little. The votes
    are summed before the shuffle, which carries one row per text.

    Rows that agree in keys and text give one row; null keys are kept. A null or empty text, or one without terms,
    gives 0, as does a tied vote. Texts of any length count whole. Other columns are ignored. An empty table gives an
    empty table.
    """
    names = [f"key_{place}" for place in range(len(keys))]
    rows = docs.select(*keys, coalesce("text", lit(""))).toDF(*names, "text")
    terms = _extract_weighted_terms(
        rows.withColumn("text_key", xxhash64("text")), [*names, "text_key"]
    )
    votes = [
        expr(f"sum(weight * (shiftright(hash, {bit}) & 1))").alias(f"for_{bit}")
        for bit in range(BITS)
    ]
    tally = terms.groupBy(*names, "text_key").agg(
        F.sum("weight").alias("total"), *votes
    )
    bits = (
        expr(f"if(2 * for_{bit} > total, shiftleft(1L, {bit}), 0L)")
        for bit in range(BITS)
    )
    return tally.select(
        *names, reduce(lambda word, bit: word.bitwiseOR(bit), bits)
    ).toDF(*keys, "fingerprint")


def hamming_distance(one: Column, other: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return bit_count(one.bitwiseXOR(other))


def hamming_similarity(one: Column, other: Column) -> Column:
    """The share of bits in which two fingerprints agree: 1 for equal texts, about a half for unrelated ones."""
    return 1 - hamming_distance(one, other) / BITS


def table_masks(radius: int, blocks: int) -> list[int]:
    """For each table, the bits that it keys on, as a signed 64-bit number."""
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("there must be more blocks than the radius, and at most 64")
    masks = [
        (1 << BITS * (block + 1) // blocks) - (1 << BITS * block // blocks)
        for block in range(blocks)
    ]
    return [
        (sum(chosen) + 2**63) % 2**64 - 2**63
        for chosen in combinations(masks, blocks - radius)
    ]


def find_near_fingerprints(
    prints: DataFrame, radius: int = 3, blocks: int = 6, tile_rows: int = 256
) -> DataFrame:
    """All other fingerprints within ``radius`` bits of each ``fingerprint`` of a stored frame that has ``doc_id`` too.

    A row holds a fingerprint and ``near``, a list of neighbours, each with its ``fingerprint``, its number of rows
    (``copies``) and their smallest ``doc_id``. A fingerprint can have several rows, which name each neighbour exactly
    once between them. Copies enter the tables once, and a large bucket is read in tiles of about ``tile_rows``.
    """
    masks = [lit(mask).cast("bigint") for mask in table_masks(radius, blocks)]
    own = col("fingerprint")
    distinct = prints.groupBy("fingerprint").agg(
        count("*").alias("copies"), F.min("doc_id").alias("doc_id")
    )
    entries = distinct.select(
        "*", posexplode(array(*map(own.bitwiseAND, masks))).alias("table", "bucket")
    )
    sizes = entries.groupBy("table", "bucket").count().filter(col("count") > 1)
    sizes = sizes.select(
        "table", "bucket", ceil(col("count") / tile_rows).alias("tiles")
    )
    members = stage(join_lookup(entries, sizes, ["table", "bucket"]), "simhash-tables")

    tiles = members.groupBy(
        "table", "bucket", pmod(xxhash64(own), "tiles").alias("tile")
    )
    tiles = tiles.agg(
        collect_list(struct("fingerprint", "copies", "doc_id")).alias("others")
    )
    probes = members.select(
        "table",
        "bucket",
        own,
        explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
    )

    def is_first_met(other: Column) -> Column:
        differing = own.bitwiseXOR(other["fingerprint"])
        first_table = coalesce(
            *(
                when(differing.bitwiseAND(mask) == 0, table)
                for table, mask in enumerate(masks)
            )
        )
        return bit_count(differing).between(1, radius) & (first_table == col("table"))

    met = probes.join(tiles, ["table", "bucket", "tile"]).select(
        own, F.filter("others", is_first_met).alias("near")
    )
    return met.filter(size("near") > 0)


def with_neighbours(prints: DataFrame, **options: int) -> DataFrame:
    """Add to a stored frame of fingerprints ``n_near``, the other rows within the radius, and ``first_near_id``.

    That is the smallest id among them and the row itself. ``options`` are those of ``near_fingerprints``. Every row
    counts and is returned, also with a null or repeated id; a row with a null fingerprint gets nulls.
    """
    itself = prints.select("fingerprint", lit(1).cast("bigint"), "doc_id")
    copies = aggregate(
        "near.copies", lit(0).cast("bigint"), lambda total, more: total + more
    )
    others = find_near_fingerprints(prints, **options).select(
        "fingerprint", copies, array_min("near.doc_id")
    )
    totals = (
        itself.union(others)
        .toDF("fingerprint", "copies", "doc_id")
        .groupBy("fingerprint")
    )
    totals = totals.agg(
        (F.sum("copies") - 1).alias("n_near"), F.min("doc_id").alias("first_near_id")
    )
    return join_lookup(
        prints.drop("n_near", "first_near_id"), totals, ["fingerprint"], "left"
    )

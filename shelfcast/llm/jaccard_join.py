"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Deduplicate documents with identical n-gram sets to one representative, regardless of the number of duplicates.
2. Shuffle the representatives' band hashes and label each bucket with its smallest id, the leader.
3. Merge buckets with the same leader into one group, so each text is shuffled once per leader rather than per band.
4. Split large groups into blocks. Each pair of blocks is a tile of bounded size, which verifies its candidates against
   their full n-gram sets. To avoid double counting, a pair counts only in the group of its first shared band.
5. Emit one row per linked document in each tile, rather than per pair, with its link count and smallest reachable id.
   The connected components of those rows are the similarity classes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    map_values,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    try_element_at,
    xxhash64,
)

from shelfcast.llm.arrays import (
    build_list_array,
    run_bounds,
    run_start_mask,
    split_batches,
)
from shelfcast.llm.components import connected_components
from shelfcast.llm.corpus import broadcast_if_small, select_texts
from shelfcast.llm.minhash import LshBanding, ngram_sets
from shelfcast.operators.frames import join_lookup
from shelfcast.sources.staging import stage

# Bytes of text sketched per batch, sized so the n-gram hashes stay in the CPU cache across all permutations.
SKETCH_BYTES = 512 << 10
BLOCK_NGRAMS = 250_000
MATRIX_COLUMNS = 1024

SKETCH_SCHEMA = "doc_id bigint, text_key bigint, set_key binary, n_ngrams bigint, buckets array<bigint>"
TILE_RESULT_SCHEMA = "doc_id bigint, n_links bigint, reaches bigint"


def _compute_sketches(corpus: DataFrame, ngram: int, banding: LshBanding) -> DataFrame:
    """Return one row per document id with its n-gram set digest and band hashes."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", SKETCH_BYTES):
            sets = ngram_sets(batch["text"], ngram)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_key": batch["text_key"],
                    "set_key": [xxhash.xxh3_128_digest(ngrams) for ngrams in sets],
                    "n_ngrams": [len(ngrams) for ngrams in sets],
                    "buckets": build_list_array(
                        banding.band_hashes(sets).ravel(),
                        np.full(len(sets), banding.bands),
                    ),
                }
            )

    first_sketch = min_by(
        struct("text_key", "set_key", "n_ngrams", "buckets"), "text_key"
    ).alias("first")
    return (
        corpus.mapInArrow(sketch_batches, SKETCH_SCHEMA)
        .groupBy("doc_id")
        .agg(first_sketch)
        .select("doc_id", "first.*")
    )


def _find_candidates(distinct_sets: DataFrame, bands: int) -> DataFrame:
    """Return the representatives that share an LSH bucket, with their groups and per-band leaders."""
    entries = distinct_sets.select(
        "doc_id", posexplode("buckets").alias("band", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    candidates = join_lookup(
        entries, buckets.filter(col("size") > 1), ["bucket"]
    ).groupBy("doc_id")
    candidates = candidates.agg(
        map_from_entries(collect_list(struct("band", "leader"))).alias("led_by")
    )
    leaders = array(
        *(
            coalesce(try_element_at("led_by", lit(band)), "doc_id")
            for band in range(bands)
        )
    )
    candidates = candidates.select(
        "doc_id",
        leaders.alias("leaders"),
        array_distinct(map_values("led_by")).alias("groups"),
    )
    return candidates.join(
        distinct_sets.select("doc_id", "text_key", "copies", "n_ngrams"), "doc_id"
    )


def _assign_tiles(
    candidates: DataFrame, corpus: DataFrame, block_rows: int
) -> DataFrame:
    """Join each candidate to its text and replicate it to every tile that includes its block."""
    assignments = candidates.withColumn("group", explode("groups")).drop(
        "groups", "text_key"
    )
    row_weight = least(
        greatest("n_ngrams", lit(BLOCK_NGRAMS // block_rows)), lit(BLOCK_NGRAMS)
    )
    n_blocks = ceil(F.sum(row_weight) / BLOCK_NGRAMS).alias("blocks")
    assignments = join_lookup(
        assignments, assignments.groupBy("group").agg(n_blocks), ["group"]
    )
    candidate_keys = broadcast_if_small(candidates.select("doc_id", "text_key"))
    texts = corpus.join(
        candidate_keys, ["doc_id", "text_key"], "left_semi"
    ).dropDuplicates(["doc_id"])
    assignments = assignments.join(texts, "doc_id").withColumn(
        "block", pmod(xxhash64("doc_id"), "blocks")
    )
    assignments = assignments.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    tile_cols = [
        least("block", "other").alias("left"),
        greatest("block", "other").alias("right"),
    ]
    return assignments.select(
        "group", *tile_cols, "block", "doc_id", "copies", "leaders", "text"
    )


def _index_shared_ngrams(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Index n-grams found in multiple sets. Return parallel arrays of set indices and n-gram ids, sorted by id."""
    all_ngrams = np.concatenate(sets)
    order = np.argsort(all_ngrams)
    set_idx = np.repeat(np.arange(len(sets)), [len(ngrams) for ngrams in sets])[order]
    _, counts = run_bounds(run_start_mask(all_ngrams[order]))
    is_shared = counts > 1
    return set_idx[np.repeat(is_shared, counts)], np.repeat(
        np.arange(is_shared.sum()), counts[is_shared]
    )


def _count_intersections(
    set_idx: np.ndarray, ngram_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the n-grams shared by each pair of left and right sets, using incidence matrix products."""
    intersections = np.zeros((len(left), len(right)))
    split_points = np.flatnonzero(run_start_mask(ngram_ids // MATRIX_COLUMNS))[1:]
    for rows, columns in zip(
        np.split(set_idx, split_points),
        np.split(ngram_ids % MATRIX_COLUMNS, split_points),
    ):
        incidence = np.zeros((set_idx.max() + 1, columns[-1] + 1), np.float32)
        incidence[rows, columns] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections


def _owns_first_shared_band(
    group: int, leaders: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return a mask of the row pairs that share a band and whose first shared band belongs to ``group``."""
    is_owned = np.zeros(len(src), bool)
    pending = np.arange(len(src))
    for band_leaders in leaders.T:
        if not len(pending):
            break
        src_leaders = band_leaders[src[pending]]
        shares_band = src_leaders == band_leaders[dst[pending]]
        is_owned[pending[shares_band & (src_leaders == group)]] = True
        pending = pending[~shares_band]
    return is_owned


def _find_component_roots(n_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component. Edges must be given in both directions."""
    labels = np.arange(n_rows)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels


def _verify_tile(tile: pa.Table, ngram: int, threshold: float) -> pa.Table:
    batch = tile.sort_by("doc_id").combine_chunks().to_batches()[0]
    ids, blocks, copies = (
        batch[name].to_numpy() for name in ("doc_id", "block", "copies")
    )
    group, left_block, right_block = (
        batch[name][0].as_py() for name in ("group", "left", "right")
    )
    sets = [
        ngrams
        for chunk in split_batches([batch], "text", SKETCH_BYTES)
        for ngrams in ngram_sets(chunk["text"], ngram)
    ]
    sizes = np.array([len(ngrams) for ngrams in sets])
    set_idx, ngram_ids = _index_shared_ngrams(sets)

    # Prune early: a set's fraction of shared n-grams is an upper bound on its similarity to any other set.
    is_viable = np.bincount(set_idx, minlength=len(ids)) / sizes >= threshold
    left = np.flatnonzero(is_viable & (blocks == left_block))
    right = np.flatnonzero(is_viable & (blocks == right_block))
    if not (len(left) and len(right)):
        return pa.table({"doc_id": ids[:0], "n_links": ids[:0], "reaches": ids[:0]})
    intersections = _count_intersections(set_idx, ngram_ids, left, right)
    is_similar = (
        intersections / (sizes[left, None] + sizes[right] - intersections) >= threshold
    )
    src, dst = np.nonzero(
        np.triu(is_similar, 1) if left_block == right_block else is_similar
    )
    src, dst = left[src], right[dst]
    is_owned = _owns_first_shared_band(
        group, batch["leaders"].flatten().to_numpy().reshape(len(ids), -1), src, dst
    )
    src, dst = np.concatenate([src[is_owned], dst[is_owned]]), np.concatenate(
        [dst[is_owned], src[is_owned]]
    )
    n_links = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
    result = pa.table(
        {
            "doc_id": ids,
            "n_links": n_links,
            "reaches": ids[_find_component_roots(len(ids), src, dst)],
        }
    )
    return result.filter(n_links > 0)


def similarity_classes(
    docs: DataFrame,
    ngram: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 256,
    block_rows: int = 500,
) -> DataFrame:
    """Cluster near-duplicates and return one row per document: ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked if their sets of n-grams (``ngram`` lowercased words) have a Jaccard similarity of at
    least ``threshold``. Pairs at the threshold are found with probability ``recall``, more similar pairs with higher
    probability, and exact duplicates always. Every link is verified, and bucket sizes are not capped. ``n_links``
    counts the other documents linked to this one, including exact duplicates. ``class_id`` is the smallest id in the
    document's connected component, or its own id if it has no links.

    Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the text with the smallest hash.
    A text shorter than ``ngram`` words links only to texts with the same words, so null, empty and blank texts are
    duplicates of each other. Texts are never truncated. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    banding = LshBanding.for_recall(threshold, recall, max_hashes)
    corpus = (
        select_texts(docs)
        .filter(col("doc_id").isNotNull())
        .withColumn("text_key", xxhash64("text"))
    )
    sketches = stage(_compute_sketches(corpus, ngram, banding), "minhash-sketches")
    representative = min_by(
        struct("doc_id", "text_key", "n_ngrams", "buckets"), "doc_id"
    ).alias("first")
    distinct_sets = sketches.groupBy("set_key").agg(
        representative, count("*").alias("copies")
    )
    distinct_sets = stage(
        distinct_sets.select("set_key", "copies", "first.*"), "minhash-sets"
    )
    candidates = stage(
        _find_candidates(distinct_sets, banding.bands), "minhash-candidates"
    )

    tiles = _assign_tiles(candidates, corpus, block_rows).groupBy(
        "group", "left", "right"
    )
    verified = stage(
        tiles.applyInArrow(
            lambda tile: _verify_tile(tile, ngram, threshold), TILE_RESULT_SCHEMA
        ),
        "minhash-links",
    )
    roots = connected_components(verified.select("doc_id", "reaches"))
    link_counts = verified.groupBy(col("doc_id").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )

    classes = distinct_sets.select("set_key", "copies", col("doc_id").alias("node"))
    classes = classes.join(roots, "node", "left").join(link_counts, "node", "left")
    return sketches.join(classes, "set_key").select(
        "doc_id",
        coalesce("root", "node").alias("class_id"),
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
    )

"""Compression-based toxicity classifier: flags windows that compress better with a toxic than a non-toxic dictionary.

Toxic documents are mostly non-toxic language, so dictionaries of each class's most frequent segments would be nearly
identical. Instead, each is trained on its own class's text to discriminate between the classes. The toxic dictionary
contains windows and stems that are far more frequent in toxic text. The non-toxic dictionary contains hard negatives:
non-toxic windows that the toxic dictionary also compresses. Only toxic segments are anchored, so they take precedence
when both dictionaries match just a stem: a non-toxic entry suppresses false positives for that word, but not for unseen
words with the same prefix. The thresholds on bytes saved per window, and the mapping from flagged windows to a
probability, are calibrated on held-out documents.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count_if,
    explode,
    lit,
    log,
    ltrim,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import build_list_array, run_start_mask, split_batches
from shelfcast.llm.compression import (
    ANCHOR,
    MIN_MATCH,
    DualDictionaryCompressor,
    build_dictionary,
    word_windows,
)
from shelfcast.llm.corpus import (
    append_computed_columns,
    broadcast_if_small,
    select_texts,
)
from shelfcast.llm.minhash import ngram_sets
from shelfcast.sources.staging import stage

# Bytes of text per batch slice. Each distinct window is compressed once per slice.
SLICE_BYTES = 4 << 20

FOLDS = 3
STEM_CHARS = range(4, 11)

# Minimum log-likelihood ratio for a segment to count as more frequent in toxic text (a p-value of about 1e-5).
MIN_EVIDENCE = 10.0

# One threshold is calibrated per rate: the maximum fraction of non-toxic windows allowed to exceed it.
FALSE_POSITIVE_RATES = (1e-2, 3e-3, 1e-3, 3e-4, 1e-4, 3e-5, 1e-5)

# Savings are clipped to between 0 and this many bytes before binning.
MAX_SAVING = 15
RIDGE_PENALTY = 0.1

# Smooth densities with this many extra non-toxic windows so a single unusual word cannot flag a short text.
PRIOR_WINDOWS = 100


def _compute_savings_histograms(
    compressor: DualDictionaryCompressor, window_words: int, texts: pa.Array
) -> np.ndarray:
    """Return a histogram of bytes saved per window for each text."""
    windows, row_indices = word_windows(texts, window_words)
    savings = np.clip(compressor.savings(windows.dictionary), 0, MAX_SAVING)[
        windows.indices.to_numpy()
    ]
    n_bins = MAX_SAVING + 1
    return np.bincount(
        row_indices * n_bins + savings, minlength=len(texts) * n_bins
    ).reshape(-1, n_bins)


def _build_features(histograms: np.ndarray, thresholds: Sequence[int]) -> np.ndarray:
    """Return an intercept and log1p features: total windows, and the count and density above each threshold."""
    n_windows = histograms.sum(axis=1)
    counts = [histograms[:, threshold + 1 :].sum(axis=1) for threshold in thresholds]
    densities = [count / (1 + n_windows / PRIOR_WINDOWS) for count in counts]
    return np.column_stack(
        [np.ones(len(histograms)), *np.log1p([n_windows, *counts, *densities])]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries and their calibration parameters. Without weights, every score is 0."""

    window_words: int
    toxic_dictionary: bytes = b""
    ordinary_dictionary: bytes = b""
    thresholds: tuple[int, ...] = (0,)
    weights: tuple[float, ...] = ()

    def _judge(
        self, compressor: DualDictionaryCompressor, texts: pa.Array
    ) -> list[pa.Array]:
        histograms = _compute_savings_histograms(compressor, self.window_words, texts)
        scores = np.zeros(len(texts))
        if self.weights:
            scores = _sigmoid(
                _build_features(histograms, self.thresholds) @ self.weights
            ) * histograms.any(axis=1)
        return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a text is toxic, and ``predicted``, which is 1 if ``score >= 0.5``.

        The score depends only on the text, which is never truncated. All rows and other columns are preserved,
        regardless of ids or duplicates; existing columns with the output names are overwritten. Texts that are null,
        empty or contain no words score 0. Empty input returns an empty DataFrame.
        """

        def make_scorer():
            return partial(
                self._judge,
                DualDictionaryCompressor(
                    self.toxic_dictionary, self.ordinary_dictionary
                ),
            )

        return append_computed_columns(
            docs,
            ["text"],
            {"score": "double", "predicted": "int"},
            make_scorer,
            SLICE_BYTES,
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts, deduplicate them and assign cross-validation folds.

    Texts are deduplicated within each class by their minimum n-gram hash, which near-duplicates usually share.
    """
    doc_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic") == 1).alias("toxic"))
    )
    doc_labels = doc_labels.join(
        select_texts(docs).select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = stage(
        doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples), "toxicity-sample"
    )

    def compute_min_hash(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                np.array([hashes[0] for hashes in ngram_sets(texts, 5)]).view(np.int64)
            )
        ]

    sample = select_texts(docs).join(broadcast_if_small(sampled_labels), "doc_id")
    sample = append_computed_columns(
        sample, ["text"], {"family": "bigint"}, lambda: compute_min_hash
    )
    deduplicated = sample.groupBy("family", "toxic").agg(F.min("text").alias("text"))
    return stage(
        deduplicated.select("text", "toxic", pmod("family", FOLDS).alias("fold")),
        "toxicity-examples",
    )


def _count_windows(examples: DataFrame, window_words: int) -> DataFrame:
    """Compute each window's document frequency in toxic and non-toxic examples, as arrays indexed by fold."""

    def explode_distinct_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", SLICE_BYTES):
            windows, row_indices = word_windows(batch["text"], window_words)
            pair_keys = np.sort(
                windows.indices.to_numpy().astype(np.int64) * len(batch) + row_indices
            )
            window, row = np.divmod(pair_keys[run_start_mask(pair_keys)], len(batch))
            yield batch.select(["toxic", "fold"]).take(row).append_column(
                "segment", windows.dictionary.take(window)
            )

    def count_by_fold(in_class: Column) -> Column:
        return array(
            *(count_if(in_class & (col("fold") == fold)) for fold in range(FOLDS))
        )

    by_segment = examples.mapInArrow(
        explode_distinct_windows, "toxic boolean, fold bigint, segment string"
    ).groupBy("segment")
    counts = by_segment.agg(
        count_by_fold(col("toxic")).alias("toxic"),
        count_by_fold(~col("toxic")).alias("ordinary"),
    )
    return stage(counts, "toxicity-windows")


def _count_segments(windows: DataFrame) -> DataFrame:
    """Aggregate counts for windows and their stems, keeping segments that occur more than once in toxic text."""
    stems = array_distinct(
        array("segment", *(substring("segment", 1, length) for length in STEM_CHARS))
    )
    totals = [
        array(*(F.sum(col(name)[n]) for n in range(FOLDS))).alias(name)
        for name in ("toxic", "ordinary")
    ]
    segments = (
        windows.withColumn("segment", explode(stems)).groupBy("segment").agg(*totals)
    )
    return stage(
        segments.filter(_sum_over_folds("toxic", range(FOLDS)) > 1), "toxicity-segments"
    )


def _sum_over_folds(counts_col: str, folds: Sequence[int]) -> Column:
    return sum(col(counts_col)[fold] for fold in folds)


def _build_top_segment_dictionary(
    segments: DataFrame, score: Column, max_bytes: int
) -> bytes:
    candidates = segments.filter(octet_length("segment") <= max_bytes // 64)
    top_segments = (
        candidates.orderBy(score.desc(), "segment")
        .limit(max_bytes // STEM_CHARS.start)
        .select("segment")
    )
    return build_dictionary((row.segment for row in top_segments.collect()), max_bytes)


def _train_dictionaries(
    windows: DataFrame, segments: DataFrame, folds: Sequence[int], max_bytes: int
) -> tuple[bytes, bytes]:
    """Train the toxic and non-toxic dictionaries on the given folds."""
    n_toxic = _sum_over_folds("toxic", folds)
    n_nontoxic = _sum_over_folds("ordinary", folds)
    base_rate = (
        windows.select(
            (F.sum(n_toxic) + 1) / (F.sum(n_toxic + n_nontoxic) + 2)
        ).first()[0]
        or 0.5
    )

    def compute_llr_term(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, count * log(count / (n_toxic + n_nontoxic) / expected_rate)
        ).otherwise(0)

    llr = compute_llr_term(n_toxic, base_rate) + compute_llr_term(
        n_nontoxic, 1 - base_rate
    )
    toxic_segments = segments.filter(
        (n_toxic > (n_toxic + n_nontoxic) * (1 + base_rate) / 2) & (llr >= MIN_EVIDENCE)
    )
    anchored = toxic_segments.withColumn("segment", concat(lit(ANCHOR), "segment"))
    toxic_dictionary = _build_top_segment_dictionary(
        anchored.filter(octet_length("segment") >= MIN_MATCH), llr, max_bytes
    )

    def make_savings_fn():
        compressor = DualDictionaryCompressor(toxic_dictionary, b"")
        return lambda column: [pa.array(compressor.savings(column))]

    nontoxic_windows = append_computed_columns(
        windows.filter(n_nontoxic > n_toxic),
        ["segment"],
        {"saving": "bigint"},
        make_savings_fn,
    )
    # Strip the leading space so adjacent dictionary entries share one; two spaces would form an anchor.
    hard_negatives = nontoxic_windows.filter(col("saving") > 0).withColumn(
        "segment", ltrim("segment")
    )
    return toxic_dictionary, _build_top_segment_dictionary(
        hard_negatives, n_nontoxic * col("saving") ** 2, max_bytes
    )


def _compute_out_of_fold_histograms(
    examples: DataFrame,
    dictionary_pairs: Sequence[tuple[bytes, bytes]],
    window_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's savings histogram and label, using the dictionaries trained with its fold held out."""

    def compute_histograms(
        compressors: list[DualDictionaryCompressor], texts: pa.Array, folds: pa.Array
    ) -> list[pa.Array]:
        histograms = np.zeros((len(texts), MAX_SAVING + 1), np.int64)
        for fold, compressor in enumerate(compressors):
            in_fold = folds.to_numpy() == fold
            histograms[in_fold] = _compute_savings_histograms(
                compressor, window_words, texts.filter(in_fold)
            )
        return [
            build_list_array(histograms.ravel(), np.full(len(texts), MAX_SAVING + 1))
        ]

    def make_histogram_fn():
        return partial(
            compute_histograms,
            [DualDictionaryCompressor(*pair) for pair in dictionary_pairs],
        )

    rows = (
        append_computed_columns(
            examples, ["text", "fold"], {"tally": "array<bigint>"}, make_histogram_fn
        )
        .select("tally", "toxic")
        .collect()
    )
    return np.array([row.tally for row in rows]), np.array([row.toxic for row in rows])


def _calibrate(
    histograms: np.ndarray, is_toxic: np.ndarray
) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """Find the lowest thresholds meeting the false positive rates and fit a logistic regression by Newton's method."""
    nontoxic_counts = histograms[~is_toxic].sum(axis=0)
    n_above = nontoxic_counts.sum() - nontoxic_counts.cumsum()
    thresholds = tuple(
        sorted(
            {
                int(np.argmax(n_above <= rate * nontoxic_counts.sum()))
                for rate in FALSE_POSITIVE_RATES
            }
        )
    )
    features = _build_features(histograms, thresholds)
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (is_toxic - probs) - RIDGE_PENALTY * weights
        )
        weights += step / max(1, np.abs(step).max())
    return thresholds, tuple(weights.tolist())


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    window_words: int = 1,
    dictionary_bytes: int = 32 << 10,
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    ``labels`` has columns ``doc_id`` and ``toxic``, where 1 means toxic. Single-word windows detect word-level
    toxicity; longer windows can learn phrases but need more examples. Labels with a null id, a null value or no
    matching document are ignored, and an id with multiple labels is toxic if any of them is 1. Texts are deduplicated.
    If either class has no examples, the model scores everything 0.
    """
    examples = _sample_examples(docs, labels, max_examples)
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel(window_words)
    windows = _count_windows(examples, window_words)
    train = partial(
        _train_dictionaries,
        windows,
        _count_segments(windows),
        max_bytes=dictionary_bytes,
    )
    dictionary_pairs = [
        train([fold for fold in range(FOLDS) if fold != held_out])
        for held_out in range(FOLDS)
    ]
    calibration = _calibrate(
        *_compute_out_of_fold_histograms(examples, dictionary_pairs, window_words)
    )
    return ToxicityModel(window_words, *train(range(FOLDS)), *calibration)

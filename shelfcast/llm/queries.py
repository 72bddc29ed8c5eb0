"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from shelfcast.llm.corpus import read, select_texts
from shelfcast.llm.decontamination import contamination_report
from shelfcast.llm.jaccard_join import similarity_classes
from shelfcast.llm.line_dedup import drop_common_lines
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.pseudonyms import pseudonymise
from shelfcast.llm.substring_dedup import remove_repeated_strings
from shelfcast.llm.token_store import read_tokens, write_tokens
from shelfcast.llm.toxicity import ToxicityModel, train_toxicity
from shelfcast.sources.staging import make_scratch_folder

# Spark redacts config keys containing "secret" in its logs. The fallback key is public and offers no protection.
KEY_SETTING = "spark.shelfcast.pseudonyms.secret"
DEMONSTRATION_KEY = "a public key, for demonstration only"

END_ID = 2


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    return train_toxicity(
        read(spark, sf_dir, "documents"),
        read(spark, sf_dir, "labels").filter(~is_held_out()),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    scored = toxicity_model(spark, sf_dir).score(
        select_texts(read(spark, sf_dir, "documents"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymise PII in every document, using the key from the session's ``KEY_SETTING`` config."""
    key = spark.conf.get(KEY_SETTING, DEMONSTRATION_KEY).encode()
    pseudonymised = pseudonymise(
        read(spark, sf_dir, "documents").select("doc_id", "text"), key
    )
    return pseudonymised.withColumn("n_replaced", size("pii_spans"))


def token_store_round_trip(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read it back and return each one's offset, length and checksum."""
    store_dir = output_dir or make_scratch_folder(spark, "token-store")
    write_tokens(read(spark, sf_dir, "documents"), store_dir, END_ID)
    return read_tokens(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's similarity class and link count at a word 5-gram Jaccard similarity of at least 0.8."""
    return similarity_classes(read(spark, sf_dir, "documents"), ngram=5, threshold=0.8)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in at least five documents. Return per-document line counts and a hash of the result."""
    deduped = drop_common_lines(
        select_texts(read(spark, sf_dir, "documents")), min_chars=40, min_docs=5
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, verbatim or with different numbers, names or units."""
    return contamination_report(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark")
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents. Return per-document counts and a hash of the result."""
    deduped = remove_repeated_strings(read(spark, sf_dir, "documents"), match_bytes=50)
    return deduped.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def length_bucket_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split documents into chunks of up to 4,096 tokens and assign them to batches of up to 65,536 padded tokens."""
    return pack_documents(
        read(spark, sf_dir, "documents"),
        max_length=4096,
        n_buckets=16,
        token_budget=65_536,
    )

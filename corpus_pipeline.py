"""Corpus pipeline: toxicity filtering, line deduplication, near-duplicate removal, decontamination and packing.

Each stage takes the previous stage's output and the directory of the corpus tables. All stages except the last
return the ``documents`` schema and ignore extra columns. They accept empty tables, texts of any length and nulls in
any column; nulls in ``lang``, ``source`` and ``n_chars`` do not affect filtering.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, struct, when, xxhash64

from shelfcast.llm.corpus import TABLES, broadcast_if_small, read
from shelfcast.llm.decontamination import find_benchmark_items
from shelfcast.llm.jaccard_join import similarity_classes
from shelfcast.llm.line_dedup import drop_common_lines
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.queries import toxicity_model
from shelfcast.sources.staging import make_scratch_folder, scratch_scope, stage

DOCUMENT_COLUMNS = list(TABLES["documents"])


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = stage(rejected.select("doc_id").distinct(), "rejected-ids")
    return docs.join(broadcast_if_small(rejected_ids), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Each row is scored on its text alone, even if it is a duplicate or has a null id. Null and empty texts are kept.
    """
    scored = toxicity_model(spark, sf_dir).score(docs.select(DOCUMENT_COLUMNS))
    return scored.filter(col("predicted") == 0).select(DOCUMENT_COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents from all but the last document, and update ``n_chars``.

    Every row is kept, even if all its lines are removed. Rows with a null text or id are unchanged, and rows with
    the same id count as one document.
    """
    deduplicated = drop_common_lines(docs.select(DOCUMENT_COLUMNS))
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("n_chars"))
    return deduplicated.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using a Jaccard threshold of 0.8 on word 5-grams.

    Null and empty texts form one cluster. Rows with the same id are deduplicated to one row, with the text used for
    the comparison. Rows with a null id cannot be compared and are kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    canonical = _exclude_documents(
        docs, similarity_classes(docs).filter(col("class_id") != col("doc_id"))
    )
    duplicate_ids = (
        docs.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    duplicate_ids = broadcast_if_small(stage(duplicate_ids, "repeated-ids"))
    min_hash_row = F.min(
        struct(xxhash64(coalesce("text", lit(""))), *DOCUMENT_COLUMNS)
    ).alias("row")
    deduped = (
        canonical.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_hash_row)
        .select("row.*")
    )
    return canonical.join(duplicate_ids, "doc_id", "left_anti").union(
        deduped.select(DOCUMENT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``, even with different numbers, names or units.

    All rows with a contaminated id are dropped. Null and empty texts, and rows with a null id, are kept.
    """
    return _exclude_documents(
        docs.select(DOCUMENT_COLUMNS),
        find_benchmark_items(docs, read(spark, sf_dir, "benchmark")),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row's tokens to length-bucketed batches. A null or empty text yields only an end token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet for the next stage.

    With ``output_dir``, each result is saved there under its stage's name, and the write fails if the path exists.
    Otherwise results go to a temporary directory that lasts for the lifetime of the application.
    """
    docs = read(spark, sf_dir, "documents")
    output_root = output_dir or make_scratch_folder(spark, "corpus")
    for name, transform in STAGES:
        with scratch_scope(spark):
            result = transform(spark, docs, sf_dir)
            result.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_root}/{name}")
    return docs

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema, with ``n_chars`` recomputed from the current text.
Extra input columns are ignored. See each operator for how it handles nulls, blank text and
duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import line_quality, queries, secret_scan, substring_dedup
from plumbline.llm.jaccard_join import JaccardJoin
from plumbline.runtime.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop documents that are too short, repetitive or heavily stripped.

    Null and empty texts count as too short.
    """
    return _select_document_columns(
        line_quality.assess_quality(_select_document_columns(docs)).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster.

    Documents with no words are all kept, though identical rows are still deduplicated.
    """
    return JaccardJoin(_select_document_columns(docs)).representatives()


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen spans of 20 or more words. All rows are kept, even if left empty."""
    return _select_document_columns(
        substring_dedup.remove_duplicate_substrings(_select_document_columns(docs))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, keeping all rows and leaving other text unchanged."""
    scanned_df = secret_scan.scan(_select_document_columns(docs))
    redacted_text = secret_scan.redacted(F.col("text"), F.col("secrets"))
    return _select_document_columns(scanned_df.withColumn("text", redacted_text))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences of 4096. A text with no words yields one end-of-document token."""
    return queries.packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to ``<sf_dir>/documents.parquet``, storing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    n_chars = F.length("text").cast("long").alias("n_chars")
    return df.select("doc_id", "text", "lang", "source", n_chars)

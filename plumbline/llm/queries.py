"""Entry points that run each corpus operator on a directory of Parquet tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import (
    bpe,
    language_id,
    line_quality,
    main_text,
    packing,
    secret_scan,
    substring_dedup,
    toxicity,
    vector_codes,
    warc_files,
)
from plumbline.llm.columns import single_spaced, text_or_empty
from plumbline.llm.dataset_manifest import DatasetManifest, row_digest
from plumbline.llm.fixity import MerkleTrees
from plumbline.llm.jaccard_join import JaccardJoin
from plumbline.llm.neighbours import PartitionIndex
from plumbline.operators.joins import null_safe_join
from plumbline.runtime import storage
from plumbline.runtime.scratch import materialize

END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_file(filename: str) -> str:
    """Return the path of a vocabulary file in the ``$TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return JaccardJoin(_read_texts(spark, data_dir)).classes().drop("text")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return PartitionIndex(embeddings_df).search(
        embeddings_df.filter(F.col("vec_id") % 50 == 0), k=5
    )


def fixity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status and corruption of every archive copy. Each subdirectory is one replica."""
    replicas = {
        name: f"{data_dir}/{name}" for name in storage.list_names(spark, data_dir)
    }
    replicas = {
        name: path
        for name, path in replicas.items()
        if not storage.is_file(spark, path)
    }
    return MerkleTrees.of(warc_files.read_replicas(spark, replicas)).audit(
        list(replicas)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return main_text.extract(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word stats and whether it passes per-source boilerplate filtering."""
    documents_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return line_quality.assess_quality(documents_df).drop("source", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    is_held_out = _fold_id() == 1
    documents_df = _read_texts(spark, data_dir)
    model = toxicity.train(
        documents_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return model.score(documents_df).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that duplicate earlier text, and hash the remaining text."""
    text_hash = F.sha2(single_spaced(text_or_empty()), 256).alias("kept_sha256")
    deduplicated_df = substring_dedup.remove_duplicate_substrings(
        _read_texts(spark, data_dir)
    )
    return deduplicated_df.select("doc_id", "n_words", "n_removed", text_hash)


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Scan each document for secrets. Return counts and a hash for base rules, and all spans."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return secret_scan.scan(_read_texts(spark, data_dir), ledger).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and hashes of its token ids and decoded text."""
    return bpe.round_trip(
        _read_texts(spark, data_dir), tokenizer_file("byte_bpe_50k.json")
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return packing_plan(_read_texts(spark, data_dir))


def packing_plan(documents_df: DataFrame) -> DataFrame:
    """Pack documents into sequences of 4096 tokens, with a checksum of each chunk's token ids."""
    chunks_df = packing.tokenize_and_chunk(
        documents_df.select("doc_id", "text"),
        tokenizer_file("word_bpe_49k.json"),
        END_OF_DOCUMENT,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.place(
        chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` fold.

    ``n_spans`` counts single-language spans, so a value above 1 indicates a language switch.
    """
    is_held_out = _fold_id() == 1
    documents_df = read_table(spark, data_dir, "documents")
    tagger = language_id.train(documents_df.filter(~is_held_out))
    return tagger.label(documents_df.select("doc_id", "text")).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").cast("long").alias("n_spans"),
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's code and error, its label's total error, and the codebooks' hash."""
    embeddings_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    compression = vector_codes.compress(embeddings_df)
    codes_df = materialize(compression.codes, "codes")
    label_errors_df = codes_df.groupBy("label").agg(
        F.try_sum("error").alias("label_error")
    )
    codebooks_csv = ",".join(map(str, compression.codebooks.ravel().tolist()))
    return null_safe_join(
        codes_df, materialize(label_errors_df, "label-errors"), ["label"]
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(codebooks_csv.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def manifest_proofs(
    spark: SparkSession, data_dir: str, edits_df: DataFrame | None = None
) -> DataFrame:
    """Return each document's entry in the corpus's Merkle manifest, and verify its proof.

    ``edits_df`` contains the old and new `document_digest` of edited documents; see
    `DatasetManifest.versions`.
    """
    manifest = DatasetManifest(
        read_table(spark, data_dir, "documents"), document_digest()
    )
    siblings = F.transform(
        "proof", lambda level: F.concat(level["left"], level["right"])
    )
    return manifest.versions(edits_df).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        F.col("version_root").alias("folded_root"),
        (F.col("version_root") == F.col("root")).alias("verified"),
    )


def document_digest(text_col: Column | str = "text") -> Column:
    """Return a document's Merkle leaf hash, taking its text from ``text_col``."""
    return row_digest("doc_id", "source", "lang", "n_chars", text_col)


def _fold_id() -> Column:
    """Assign each document to fold 0, 1 or 2 by hashing its ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % 3


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")

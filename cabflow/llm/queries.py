"""The operators applied to whole tables; each function takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import (decontaminate, embedding_dedup, fill_in_middle, filter_audit, language_id, language_model,
                         license_scan, line_dedup, near_dedup, quality, sentencepiece, warc)
from cabflow.session import run_dir

PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def piece_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def _fold(folds: int):
    """The part that a document belongs to, by checksum of its doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, its next best segmentations, and whether decoding gave the text back."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = sentencepiece.encode_texts(docs, piece_model())
    return encoded.select("row.doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "score", "next_best", "exact")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document how many of its words stand in benchmark passages, and in which items."""
    found = decontaminate.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "spans")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learned from the labels of four fifths of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").where(_fold(5) != 0)
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).select("row.doc_id", "score")
    return scored.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of each vector."""
    return embedding_dedup.similar_vectors(_table(spark, tables_dir, "embeddings"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in all documents, with coverage and span."""
    return license_scan.scan_licenses(_table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document how many lines repeat elsewhere, and the digest of what stays."""
    kept = line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    models = language_id.fit_languages(docs.where(_fold(4) != 2).select("text", "lang"))
    found = language_id.identify_languages(docs.select("doc_id", "text"), models)
    return found.select("row.doc_id", "lang_pred", "score", "accepted").select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record reads after it was written to web archives."""
    index = warc.write_archives(_table(spark, tables_dir, "pages"), run_dir(spark, "archives"))
    return warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is cut for filling in its middle, with digests of the result and of the text rebuilt from it."""
    cut = fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(fill_in_middle.restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_audit.audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to a byte model learned from six sevenths of them."""
    scored = language_model.score_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), _fold(7) != 2)
    return scored.select("doc_id", F.coalesce(_fold(7) == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")

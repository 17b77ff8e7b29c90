"""Documents made ready for training: one stage after another, each stored and read again by the next.

Each stage takes (spark, docs, tables_dir).  All but the last return the
columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import decontaminate, language_id, line_dedup, near_dedup, queries, sentencepiece
from cabflow.llm.tables import stored
from cabflow.session import prepare


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that their lang column names; texts without letters go."""
    prepare(spark)
    models = language_id.fit_languages(docs.select("text", "lang"))
    return language_id.identify_languages(docs, models).where("accepted").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the lines that other documents hold too.

    A document that has nothing but blanks and line breaks left goes.  Null
    and empty texts lose no line and stay.
    """
    prepare(spark)
    kept = line_dedup.drop_repeated_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    kept = kept.select("row.*", "text")
    return kept.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each class of near duplicates.

    Texts without words (null, empty, only marks) are no one's duplicates and stay.
    """
    prepare(spark)
    classes = near_dedup.near_duplicates(docs)
    return docs.join(classes.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without passages of the benchmark; a document that mostly consists of them goes, null and empty ones stay."""
    prepare(spark)
    return decontaminate.remove_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, the piece ids of the text, checked by decoding them, and its next best segmentations; a null or empty text has no ids."""
    prepare(spark)
    encoded = sentencepiece.encode_texts(docs.select("doc_id", "text"), queries.piece_model())
    return encoded.select("row.doc_id", "ids", "score", "next_best", "exact")


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("MinHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of `tables_dir`."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs

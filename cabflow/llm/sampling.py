"""Bounded samples of labelled rows, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """(text, label) of about `per_label` rows of each label, or all of them where there are fewer.

    Every text gets its share of the sample: of n copies, n times the label's
    share are drawn, rounded up or down by hash of the text.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == value, min(1.0, per_label / n)).otherwise(share)
    hashed = rows.select("text", label, F.xxhash64("text").alias("hash"))
    chance = F.pmod("hash", F.lit(1_000_000)) / 1_000_000
    drawn = hashed.groupBy(label, "hash").agg(F.count("*").alias("copies"))
    drawn = drawn.select(label, "hash", F.floor(F.col("copies") * share + chance).cast("int").alias("drawn")).where("drawn > 0")
    # Copies are combined before they are dealt out, so a common text does not fill a task.
    texts = hashed.join(F.broadcast(drawn), [label, "hash"]).groupBy(label, "hash", "drawn").agg(F.max("text").alias("text"))
    return texts.select("text", label, F.explode(F.sequence(F.lit(1), "drawn")).alias("copy")).select("text", label)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """(text, label) of about `per_label` documents of each label in `labels` (doc_id, label), or all where there are fewer.

    Documents are drawn by hash of their doc_id before any text is read, so
    only the drawn texts leave the scan of `docs`.
    """
    counts = {r[0]: r[1] for r in labels.groupBy(label).count().collect() if r[0] is not None}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == value, per_label / n).otherwise(share)
    drawn = labels.select("doc_id", label).where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 < share)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", label)

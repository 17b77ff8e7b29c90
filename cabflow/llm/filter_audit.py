"""How corpus filters overlap: what each would remove alone, in any order, and at whose cost."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.tables import stored
from cabflow.llm.text import as_bytes, batches_by_size

_CAPITALS = bytes(range(65, 91))
_SIGNS = b"#$%&*|"
_HELD_PARTS = 10_000  # parts that a task sums up before it passes them on
COUNTS = ("all", "good", "toxic")


def survival_word(failed: int, filters: int = 5) -> int:
    """One bit for every subset of the filters: set where a document that fails `failed` survives them all."""
    return sum(1 << subset for subset in range(1 << filters) if not subset & failed)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit `words` have each bit set.

    Carry-save adders turn three words into two, one of the same weight and
    one of twice the weight, so all 32 columns are counted at once.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            either = a ^ b
            carries.append(a & b | either & c)
            words = np.concatenate([either ^ c, words[3 * third :]])
        for word in words.tolist():
            counts += weight * (word >> np.arange(32) & 1)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def _tested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches_by_size(batches):
        texts = [t or b"" for t in as_bytes(batch.column("text"))]
        chars = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()
        failed = []
        for text, length in zip(texts, chars):
            words = text.split()
            capitals = len(text) - len(text.translate(None, _CAPITALS))
            failed.append((len(words) < 50) | (100 * len(set(words)) < 65 * len(words)) << 1 | (100 * capitals > 5 * length) << 2
                          | (len(text.translate(None, _SIGNS)) < len(text)) << 3)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "part": batch.column("part"), "failed": pa.array(failed, pa.int32()),
            "digest": pa.array([xxhash.xxh3_128_digest(t) for t in texts], pa.binary())})


def failed_filters(docs: DataFrame, part: str = "source") -> DataFrame:
    """(doc_id, part, failed): the filters that each whole text of `docs` fails, as bits.

    1: under 50 words.  2: under 65 % of the words differ.  4: over 5 % of the
    characters are capitals.  8: holds one of # $ % & * |.  16: a document
    with a smaller doc_id has the same text.

    Null texts are empty texts and null parts the empty part.  Rows without
    doc_id are never copies, and rows that repeat a doc_id are no copies of
    each other.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    tested = stored(rows.mapInArrow(_tested, "doc_id long, part string, failed int, digest binary"), "tested")
    # The first holder of each text is a partial aggregate, and (doc_id, digest)
    # spreads the copies of a common text over all tasks.
    first = tested.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    found = tested.join(first, ["doc_id", "digest"], "left")
    return found.select("doc_id", "part", F.when(F.col("first") | F.col("doc_id").isNull(), F.col("failed")).otherwise(F.col("failed") + 16).alias("failed"))


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, np.ndarray] = {}

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict({
            "part": pa.array(list(held), pa.string()),
            **{name: pa.array([h[k].tolist() for h in held.values()], pa.list_(pa.int64())) for k, name in enumerate(COUNTS)}})
        held.clear()
        return batch

    for batch in batches:
        words = batch.column("word").to_numpy(zero_copy_only=False).astype(np.uint32)
        labels = [batch.column(c).to_numpy(zero_copy_only=False).astype(bool) for c in ("good", "toxic")]
        parts = batch.column("part").dictionary_encode()
        place = parts.indices.to_numpy()
        for k, part in enumerate(parts.dictionary.to_pylist()):
            own = place == k
            counts = np.stack([bit_counts(words[own & kind]) for kind in (True, *labels)])
            held[part] = held[part] + counts if part in held else counts
        if len(held) > _HELD_PARTS:
            yield flush()
    yield flush()


def subset_survivors(failures: DataFrame, filters: int = 5) -> DataFrame:
    """(part, all, good, toxic): for every subset of up to five filters, how many documents of a part survive it.

    `failures` holds part, failed (the filters a document fails, as bits) and
    the labels good and toxic.  Each array has one count per subset, the
    subset's bits being its place.  A null label is no label.
    """
    words = F.array(*[F.lit(survival_word(f, filters)) for f in range(1 << filters)])
    rows = failures.select("part", words[F.col("failed")].cast("long").alias("word"),
                           *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("good", "toxic")])
    sums = rows.mapInArrow(_summed, "part string, all array<long>, good array<long>, toxic array<long>")
    total = [F.array(*[F.sum(F.col(c)[k]) for k in range(1 << filters)]).alias(c) for c in COUNTS]
    return sums.groupBy("part").agg(*total)


def order_report(survivors: DataFrame, names: str = "ABCDE") -> DataFrame:
    """What every step of every order of the filters does to each part; `names` has a letter for each filter.

    kept and removed count the documents after and at a step, redundant those
    that fail its filter but were gone before, unique_fails those that fail
    no other.  good_lost and toxic_lost are the labelled ones among the
    removed.  shapley sums removed over all orders, whatever the filter's step.
    """
    orders = list(permutations(range(len(names))))
    step = np.array([[sum(1 << f for f in order[:k]) for k in range(len(names) + 1)] for order in orders])
    before, after, own = step[:, :-1].ravel(), step[:, 1:].ravel(), np.array(orders).ravel()
    every = (1 << len(names)) - 1
    labels = {"filter_order": np.repeat(["".join(names[f] for f in o) for o in orders], len(names)),
              "step": np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders))}

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                n, good, toxic = (np.asarray(x) for x in row[1:])
                removed = n[before] - n[after]
                yield pd.DataFrame({
                    "part": row[0], **labels, "kept": n[after], "removed": removed, "redundant": n[0] - n[1 << own] - removed,
                    "unique_fails": n[every ^ 1 << own] - n[every], "good_lost": good[before] - good[after],
                    "toxic_lost": toxic[before] - toxic[after],
                    "shapley": np.bincount(own, removed).astype(np.int64)[own]})

    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return survivors.select("part", *COUNTS).mapInPandas(report, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counts))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """The report over five text filters for every part of `docs`; `labels` names good (quality 1) and toxic documents.

    A document with several label rows is good, or toxic, if one of them says so.
    Without documents there are no rows.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return order_report(subset_survivors(failed_filters(docs, part).join(marks, "doc_id", "left")))

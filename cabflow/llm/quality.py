"""Quality scores from a logistic regression over hashed word n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.sampling import labelled_texts
from cabflow.llm.text import as_bytes, small_batches

# Words, line breaks and runs of marks: layout and shouting are signs of quality too.
_TOKENS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|\n+|[^\s0-9A-Za-z\x80-\xff]+")


def features(text: bytes | None, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed single tokens and pairs of neighbours, with their counts scaled to unit length.

    A token that repeats the one before it is the same pair whatever the token.
    """
    tokens = _TOKENS.findall(text or b"")
    one = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
    two = one[:-1] * np.uint64(0x9E3779B1) + one[1:] * np.uint64(0x85EBCA77)
    two[one[1:] == one[:-1]] = 0
    hashed = np.concatenate([one * np.uint64(0x9E3779B97F4A7C15), two * np.uint64(0xC2B2AE3D27D4EB4F)]) >> np.uint64(64 - bits)
    places, counts = np.unique(hashed.astype(np.int64), return_counts=True)
    values = np.sqrt(counts)
    return places, values / max(1.0, np.sqrt(counts.sum()))


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], bits: int, epochs: int = 5,
             alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights after `epochs` passes of follow-the-regularised-leader updates; the last weight is the intercept."""
    z, n = np.zeros(2**bits + 1), np.zeros(2**bits + 1)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            at, x = np.append(rows[k][0], 2**bits), np.append(rows[k][1], 1.0)
            w = _weights(z[at], n[at], alpha, beta, l1, l2)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - labels[k]) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return _weights(z, n, alpha, beta, l1, l2).astype(np.float32)


def _weights(z: np.ndarray, n: np.ndarray, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 5000, bits: int = 18) -> np.ndarray:
    """Weights learned from about `per_label` texts of `docs` for each quality, 0 or 1, in `labels` (doc_id, quality).

    Fewer texts of one label count for more, as classes are sampled apart:
    the intercept is set back to the labels' true shares.  Rows without label
    or text teach nothing; without any row, every text scores 0.5.
    """
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sample = labelled_texts(docs, known, "quality", per_label).where("text is not null")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["text", "quality"])
        rows = [features(t.encode(), bits) for t in group["text"]]
        labels = group["quality"].tolist()
        return pd.DataFrame({"weights": [fit_ftrl(rows, labels, bits).tobytes()], "zeros": [labels.count(0)], "ones": [labels.count(1)]})

    fitted = sample.withColumn("all", F.lit(0)).groupBy("all").applyInPandas(fit, "weights binary, zeros long, ones long").collect()
    if not fitted:
        return np.zeros(2**bits + 1, np.float32)
    weights = np.frombuffer(fitted[0].weights, np.float32).copy()
    share = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    taken = {0: fitted[0].zeros, 1: fitted[0].ones}
    if len(share) == 2 and all(taken.values()):
        weights[-1] += np.log(share[1] / taken[1]) - np.log(share[0] / taken[0])
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """`docs` (as the struct `row`) with score: how likely label 1 is for the whole text, 0 to 1.

    Null and empty texts have no features and get the intercept's score.
    """
    shared, bits = docs.sparkSession.sparkContext.broadcast(weights), int(np.log2(len(weights)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in small_batches(batches):
            sums = [float(w[at] @ x + w[-1]) for at, x in (features(t, bits) for t in as_bytes(batch.column("text")))]
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums), -35, 35)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores, pa.float64())], names=["row", "score"])

    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")
    return rows.mapInArrow(run, rows.select("row").schema.add("score", "double"))

"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.components import components
from cabflow.llm.tables import stored
from cabflow.llm.text import as_bytes, hashes, mix, shingles, small_batches, words_of

_STEP = 0x9E3779B97F4A7C15


def prob_minhash(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, n_docs: int, slots: int) -> np.ndarray:
    """Signatures (n_docs x slots) of weighted sets given as parallel arrays.

    Every element arrives in a Poisson process at the rate of its weight, each
    arrival hits a random slot, and a slot keeps the element that hit it first.
    Two signatures agree in a slot with the probability Jaccard similarity of
    the sets.  An element stops once it is later than every slot's first hit.
    """
    first = np.full(n_docs * slots, np.inf)
    winner = np.zeros(n_docs * slots, np.uint64)
    time, step, latest = np.zeros(len(doc)), 0, np.full(n_docs, np.inf)
    while len(doc):
        step += 1
        draw = mix(element + np.uint64(step * _STEP % 2**64))
        time = time - np.log1p(-(draw >> np.uint64(11)).astype(float) * 2.0**-53) / weight
        slot = doc * slots + ((draw & np.uint64(2047)).astype(np.int64) * slots >> 11)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        winner[slot[won]] = element[won]
        if step < 8 or step % 16 == 0:
            latest = first.reshape(n_docs, slots).max(axis=1)
        going = time < latest[doc]
        doc, element, weight, time = doc[going], element[going], weight[going], time[going]
    return winner.reshape(n_docs, slots)


def _bands(signed: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band of each signature."""
    keys = np.zeros((len(signed), bands), np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * np.uint64(_STEP) + signed[:, k::rows])
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], width: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        ids, digests, sets = [], [], []
        for i, text in zip(batch.column("id").to_pylist(), as_bytes(batch.column("text"))):
            if words := words_of(text):
                ids.append(i)
                digests.append(hashlib.md5(b" ".join(words), usedforsecurity=False).digest())
                sets.append(np.unique(shingles(hashes(words), width), return_counts=True))
        if not ids:
            continue
        doc = np.repeat(np.arange(len(ids)), [len(e) for e, _ in sets])
        element, count = (np.concatenate(part) for part in zip(*sets))
        signed = prob_minhash(doc, element, np.ones(len(doc)), len(ids), bands * rows)
        buckets = list(_bands(signed, bands, rows))
        # Where no run repeats, the weighted signature is the plain one.
        if len(repeats := np.unique(doc[count > 1])):
            own = np.isin(doc, repeats)
            weighted = prob_minhash(np.searchsorted(repeats, doc[own]), element[own], 1 + np.log(count[own]), len(repeats), bands * rows)
            for k, keys in zip(repeats, _bands(weighted, bands, rows)):
                buckets[k] = np.union1d(buckets[k], keys)
        yield pa.RecordBatch.from_pydict({
            "id": pa.array(ids, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "signature": pa.array([r.tobytes() for r in signed.astype(np.uint8)], pa.binary()),
            "buckets": pa.array(buckets, pa.list_(pa.int64())),
        })


def _agreeing(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree in at least this share of slots."""
    for batch in batches:
        if batch.num_rows:
            a, b = (np.array([np.frombuffer(x, np.uint8) for x in batch.column(c).to_pylist()]) for c in ("sa", "sb"))
            near = (a == b).mean(axis=1) >= least
            yield batch.select(["a", "b"]).filter(pa.array(near))


def _tree_links(size: int, near: Iterator[tuple[int, np.ndarray]]) -> list[tuple[int, int]]:
    """Of the pairs in `near` (i with all its j), those that join what no earlier pair has joined."""
    parent, links = list(range(size)), []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for i, others in near:
        for j in others.tolist():
            if (a := root(i)) != (b := root(j)):
                parent[a] = b
                links.append((i, j))
    return links


def in_blocks(members: DataFrame, block: int) -> DataFrame:
    """(id, cluster, bin, i, j, side): every pair of a cluster's members meets in one group of (bin, i, j).

    A cluster of over `block` members is dealt into blocks, and a member goes
    to every pair of blocks that its own block is part of; there, side tells
    the two blocks apart.  Smaller clusters share a bin.
    """
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n")).where("n > 1")
    sizes = sizes.select("cluster", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    placed = members.join(sizes, "cluster").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    bins = F.lit(max(1, members.count() // block))
    return placed.select(
        "id", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        F.when(F.col("own") > F.col("other"), 1).otherwise(0).alias("side"),
        F.when(F.col("blocks") == 1, F.struct(F.pmod(F.xxhash64("cluster"), bins).alias("a"), F.lit(True).alias("b")))
        .otherwise(F.struct(F.col("cluster").alias("a"), F.lit(False).alias("b"))).alias("bin"))


def _agreeing_members(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between members of the same bucket whose signatures agree in at least this share of slots."""
    links = []
    for _, bucket in group.groupby("cluster", sort=False):
        ids, side = bucket["id"].to_numpy(), bucket["side"].to_numpy()
        signatures = np.frombuffer(b"".join(bucket["signature"]), np.uint8).reshape(len(ids), -1)
        others = np.flatnonzero(side == 1) if side.any() else np.arange(len(ids))
        near = ((i, others[(signatures[others] == signatures[i]).mean(axis=1) >= least]) for i in np.flatnonzero(side == 0))
        links += [(ids[i], ids[j]) for i, j in _tree_links(len(ids), near)]
    return pd.DataFrame(links, columns=["a", "b"]).astype("int64")


def neighbourhoods(signed: DataFrame, least: float, rounds: int = 3, block: int = 500) -> DataFrame:
    """Links (a, b) between documents that share a bucket and roughly agree, enough to connect all such pairs' groups.

    The document found in the fullest buckets is each bucket's centre.  Those
    that roughly agree with it join it, and the rest of the bucket starts over
    with a centre of its own.  A round makes one pair a member, so a large
    group of copies is settled without its pairs.  What is left after `rounds`
    shares a bucket by a common passage: it is compared in full, in blocks.
    """
    left = signed.select("id", F.explode("buckets").alias("bucket"))
    left = left.join(left.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket")
    left = stored(left, "buckets")
    weights = left.groupBy("id").agg(F.sum("n").alias("weight"))
    # Only documents that share a bucket are ever compared, so the rounds join their signatures alone.
    signatures = stored(signed.select("id", "signature").join(weights, "id"), "candidates")
    left = left.join(signatures.select("id", "weight"), "id").select("bucket", "id", "weight")
    found = None
    for _ in range(rounds):
        centre = left.groupBy("bucket").agg(
            F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("top"), F.count("*").alias("n"))
        centre = centre.where("n > 1").select("bucket", (-F.col("top.id")).alias("centre"))
        members = stored(left.join(centre, "bucket").where("id != centre"), "members")
        if members.isEmpty():
            return found if found is not None else members.select(F.col("id").alias("a"), F.col("centre").alias("b"))
        pairs = members.select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
        pairs = pairs.join(signatures.select(F.col("id").alias("a"), F.col("signature").alias("sa")), "a")
        pairs = pairs.join(signatures.select(F.col("id").alias("b"), F.col("signature").alias("sb")), "b")
        near = stored(pairs.mapInArrow(lambda it: _agreeing(it, least), "a long, b long"), "near")
        found = near if found is None else found.union(near)
        settled = near.select(F.col("a").alias("id"), F.col("b").alias("centre"))
        left = members.join(settled, ["id", "centre"], "left_anti").select("bucket", "id", "weight")
    rest = stored(left.select("id", F.col("bucket").alias("cluster")), "rest")
    return found.union(in_blocks(rest, block).join(signatures.select("id", "signature"), "id").groupBy("bin", "i", "j").applyInPandas(
        lambda g: _agreeing_members(g, least), "a long, b long"))


def similar_pairs(sets: list[np.ndarray], side: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs (by position) that join sets of Jaccard similarity >= least into trees.

    Sets of side 0 and 1 are compared across; where all have side 0, within.
    Shared elements are counted through an inverted index.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(element, kind="stable")
    holders, ends = owner[order], np.cumsum(np.bincount(element))
    starts, at = ends - np.bincount(element), np.concatenate([[0], np.cumsum(sizes)])
    across = side.any()

    def near() -> Iterator[tuple[int, np.ndarray]]:
        for i in np.flatnonzero(side == 0):
            own = element[at[i] : at[i + 1]]
            shared = np.bincount(np.concatenate([holders[starts[e] : ends[e]] for e in own]), minlength=len(sets))
            close = shared >= least * (sizes + sizes[i] - shared) - 1e-9
            yield i, np.flatnonzero(close & (side == 1) if across else close[: i + 1])

    return _tree_links(len(sets), near())


def _verify(group: pd.DataFrame, width: int, least: float) -> pd.DataFrame:
    links = []
    for _, cluster in group.groupby("cluster", sort=False):
        sets = [np.unique(shingles(hashes(words_of(t.encode())), width)) for t in cluster["text"]]
        ids = cluster["id"].to_numpy()
        links += [(ids[i], ids[j]) for i, j in similar_pairs(sets, cluster["side"].to_numpy(), least)]
    return pd.DataFrame(links, columns=["a", "b"]).astype("int64")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    least: float = 0.8, bands: int = 28, rows: int = 7, block: int = 500) -> DataFrame:
    """(doc_id, class_id, kept): documents linked by near-duplicate texts share the smallest doc_id.

    Two texts link when the Jaccard similarity of their runs of `width` words
    is at least `least`.  Texts with equal words count once.  Candidates come
    from shared bands of two signatures: one counts each run once, as the
    comparison does, the other weighs it by 1 + ln(its count).  Each
    neighbourhood of candidates (signatures agreeing in over half of what
    `least` asks) is then compared in full, in blocks of `block` texts, so a
    large group spreads over many tasks and only the links of a spanning tree
    leave them.  At similarity 0.8 a pair shares no band in 0.1 % of cases.

    A text without words (null, empty, punctuation) is a class of its own.
    Rows without doc_id have no class and are kept.  One row is returned for
    every row of `docs`; rows that repeat a doc_id share their class.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = docs.where("id is not null")
    signed = stored(known.mapInArrow(lambda it: _sign(it, width, bands, rows),
                                     "id long, digest binary, signature binary, buckets array<long>"), "signatures")
    first = stored(signed.groupBy("digest").agg(F.min("id").alias("id"), F.min_by("signature", "id").alias("signature"),
                                                F.min_by("buckets", "id").alias("buckets")), "distinct-texts")
    cluster = components(neighbourhoods(first.select("id", "signature", "buckets").dropDuplicates(["id"]), 0.6 * least))
    placed = in_blocks(cluster.select("id", F.col("component").alias("cluster")), block)
    texts = known.where("text is not null").join(cluster.select("id"), "id", "left_semi").dropDuplicates(["id"])
    links = placed.join(texts, "id").groupBy("bin", "i", "j").applyInPandas(
        lambda g: _verify(g, width, least), "a long, b long")
    same = signed.join(first.select("digest", F.col("id").alias("rep")), "digest").where("id != rep")
    links = links.union(same.select(F.col("id").alias("a"), F.col("rep").alias("b")))
    classes = components(links)
    return docs.select("id").join(classes, "id", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("component", "id").alias("class_id"),
        (F.col("id").isNull() | F.col("component").isNull() | (F.col("component") == F.col("id"))).alias("kept"))

"""Near-duplicate vectors: spherical k-means cells, with blocked cosine products inside them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.components import components
from cabflow.llm.tables import stored


def spherical_kmeans(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """`k` unit centres of unit vectors, each the direction of its members' sum."""
    centres = vectors[np.random.default_rng(0).choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        sums = np.zeros_like(centres)
        np.add.at(sums, (vectors @ centres.T).argmax(axis=1), vectors)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return centres


def _unit(column) -> np.ndarray:
    x = np.array(list(column), dtype=float)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps squares of tiny and huge numbers in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(batches: Iterator[pa.RecordBatch], centres: dict[int, np.ndarray], reach: float) -> Iterator[pa.RecordBatch]:
    """The row once for its own cell, and once for each cell whose members may lie within `reach` of it."""
    for batch in batches:
        sizes = np.array(batch.column("size").to_pylist())
        rows, cells, home = [], [], []
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            near = _unit(batch.column("embedding").take(pa.array(own)).to_pylist()) @ centres[size].T
            best = near.argmax(axis=1)
            apart = np.linalg.norm(centres[size][best][:, None] - centres[size][None], axis=2)
            # Distance to the plane between the two cells, over which a near vector would have to lie.
            at, cell = np.nonzero(near.max(axis=1)[:, None] - near <= reach * apart + 1e-12)
            rows.append(own[at])
            cells.append(cell)
            home.append(cell == best[at])
        if rows:
            out = batch.take(pa.array(np.concatenate(rows)))
            out = out.append_column("cell", pa.array(np.concatenate(cells), pa.int32()))
            yield out.append_column("home", pa.array(np.concatenate(home)))


def _compare(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of the block's home vectors to its other side, and the smallest id that its links reach."""
    left, right = group[group["target"]], group[~group["target"]]
    if left.empty or right.empty:
        return pd.DataFrame({"id": [], "links": [], "low": []}).astype("int64")
    a, b = left["id"].to_numpy(), right["id"].to_numpy()
    link = _unit(left["embedding"]) @ _unit(right["embedding"]).T >= least
    link &= a[:, None] != b[None]
    links = link @ right["copies"].to_numpy()
    at, to = np.nonzero(link)
    low_a, low_b = a.copy(), b.copy()
    while True:
        before = low_a.sum(), low_b.sum()
        np.minimum.at(low_a, at, low_b[to])
        np.minimum.at(low_b, to, low_a[at])
        if before == (low_a.sum(), low_b.sum()):
            break
    return pd.DataFrame({"id": np.concatenate([a, b]), "links": np.concatenate([links, np.zeros_like(b)]),
                         "low": np.concatenate([low_a, low_b])})


def similar_vectors(vectors: DataFrame, least: float = 0.98, cell_rows: int = 4000, block: int = 2000,
                    sample: int = 20_000, max_cells: int = 1000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors` (vec_id, embedding, label).

    Vectors of the same label and length link when their cosine is at least
    `least`.  Equal vectors are compared once.  The centres are fitted on a
    sample of about `sample` vectors; every vector is then put into its cell,
    and also into each cell over whose border a near vector can lie, so no
    link is lost there.  A cell with many vectors is compared block by block.

    A vector that is null, empty, all zeros, or holds a null or a number that
    is not finite links with nothing, nor does one without label.  A row
    without vec_id is kept and has no component.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    same = usable.groupBy("label", "embedding")
    first = stored(same.agg(F.min("id").alias("id"), F.countDistinct("id").alias("copies")), "vectors")
    first = first.withColumn("size", F.size("embedding"))
    count = {r["size"]: (r["n"], r["labels"]) for r in first.groupBy("size").agg(
        F.count("*").alias("n"), F.approx_count_distinct("label").alias("labels")).collect()}
    centres = {}
    for size, (n, labels) in count.items():
        share = min(1.0, sample / n)
        some = first.where((F.col("size") == size) & (F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000))
        fitted = _unit([r[0] for r in some.select("embedding").collect()] or [np.eye(1, size)[0]])
        centres[size] = spherical_kmeans(fitted, max(1, min(n // (max(labels, 1) * cell_rows), max_cells, len(fitted) // 10)))
    shared = vectors.sparkSession.sparkContext.broadcast(centres)
    reach = float(np.sqrt(2 - 2 * least))
    placed = first.mapInArrow(lambda it: _cells(it, shared.value, reach),
                              "label " + dict(first.dtypes)["label"] + ", embedding " + dict(first.dtypes)["embedding"]
                              + ", id long, copies long, size int, cell int, home boolean")
    placed = stored(placed, "cells")
    key = ["label", "size", "cell"]
    blocks = placed.groupBy(*key).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = placed.join(blocks, key).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = [*key, "id", "copies", "embedding"]
    tasks = placed.where("home").select(*columns, F.col("own").alias("i"), F.col("other").alias("j"), F.lit(True).alias("target")).union(
        placed.select(*columns, F.col("other").alias("i"), F.col("own").alias("j"), F.lit(False).alias("target")))
    found = stored(tasks.groupBy(*key, "i", "j").applyInPandas(
        lambda g: _compare(g, least), "id long, links long, low long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = components(found.where("low < id").select(F.col("id").alias("a"), F.col("low").alias("b")))
    classes = first.join(links, "id", "left").join(reached, "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    members = usable.join(classes, ["label", "embedding"]).groupBy("id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return rows.select("id").join(members, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))

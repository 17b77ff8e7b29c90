"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.tables import stored


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that links (a, b) reach from each linked id.

    Alternates two contractions until nothing changes: every node points its
    larger neighbours, then its smaller ones, to the smallest of them.  The
    minimum is a partial aggregate and the rest are plain joins, so a node
    with very many links is never gathered into one task.  Takes a number of
    passes that grows with the logarithm of the longest chain.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = stored(links, "links"), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _smallest(both).select("a", F.least("a", "low").alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _smallest(larger)
        joined = larger.join(low, "a")
        smaller = joined.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(smaller.union(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    own = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(own)

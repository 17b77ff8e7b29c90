"""The context-tree model against a plain recursive one, and its yardstick against plain counting."""

from __future__ import annotations

import math
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from cabflow.llm import language_model, queries
from tests.conftest import tables

DEPTH = language_model.DEPTH


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


class PlainTree:
    """Context-tree weighting as defined: one pair of counts for each context and bits so far."""

    def __init__(self, texts: list[bytes]):
        self.counts, self.below = Counter(), {}
        for text in texts:
            for context, node, bit in self.decisions(text):
                for depth in range(DEPTH + 1):
                    self.counts[context[DEPTH - depth :], node, bit] += 1
                    if depth:
                        self.below.setdefault((context[DEPTH - depth + 1 :], node), set()).add(context[DEPTH - depth :])
        self.weights = {}

    @staticmethod
    def decisions(text: bytes):
        text = b"\n" * DEPTH + text
        for place in range(DEPTH, len(text)):
            node = 1
            for bit in f"{text[place]:08b}":
                yield text[place - DEPTH : place], node, int(bit)
                node = 2 * node + int(bit)

    def own(self, context: bytes, node: int) -> float:
        a, b = self.counts[context, node, 0], self.counts[context, node, 1]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def weight(self, context: bytes, node: int) -> float:
        if (context, node) not in self.weights:
            own = self.own(context, node)
            if len(context) < DEPTH:
                below = sum(self.weight(c, node) for c in self.below.get((context, node), ()))
                high = max(own, below)
                own = high + math.log((math.exp(own - high) + math.exp(below - high)) / 2)
            self.weights[context, node] = own
        return self.weights[context, node]

    def score(self, text: bytes) -> float:
        total = 0.0
        for context, node, bit in self.decisions(text):
            p = None
            for depth in range(DEPTH, -1, -1):
                short = context[DEPTH - depth :]
                n = [self.counts[short, node, b] for b in (0, 1)]
                estimate = (n[bit] + 0.5) / (sum(n) + 1)
                share = 1.0 if p is None else math.exp(self.own(short, node) - self.weight(short, node)) / 2
                p = share * estimate + (1 - share) * (p or 0)
            total += math.log10(p)
        return total


# Made-up texts: empty, blank, repeated, with long characters, learned or not.
ROWS = [(1, "the cat sat on the mat", True), (2, "The  cat\nsat", True), (3, "a dog", False), (4, None, True), (5, "", False), (None, " \t", None),
        (7, "the cat sat on the mat", True), (7, "żółw 🙂 the", False), (8, "abcdefgh" * 40, True), (9, "\x00\x7f", False)]


@pytest.mark.parametrize("block_bytes", [1, 100, 10**6])
def test_scores_match_a_plain_tree(spark, block_bytes):
    docs = spark.createDataFrame([(*r, "clash") for r in ROWS], "doc_id long, text string, learned boolean, key string").coalesce(2)
    out = language_model.score_texts(docs, F.col("learned"), block_bytes).collect()
    sequences = [(i, b" ".join(words(t)) + b"\n", learned) for i, t, learned in ROWS]
    tree = PlainTree([s for _, s, learned in sequences if learned])
    expected = sorted((i or 0, tree.score(s)) for i, s, _ in sequences)
    got = sorted((r.doc_id or 0, r.score) for r in out)
    assert [i for i, _ in got] == [i for i, _ in expected]
    assert [s for _, s in got] == pytest.approx([s for _, s in expected], rel=1e-6)
    assert all(r.bits_per_byte > 0 for r in out)
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "ab c")], "doc_id long, text string")
    row = language_model.score_texts(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert row.score == pytest.approx(5 * 8 * math.log10(0.5))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_document_probabilities(spark, folder):
    docs = [(r.doc_id, words(r.text)) for r in spark.read.parquet(f"{tables(folder)}/documents.parquet").select("doc_id", "text").collect()]
    counts = Counter()
    for i, w in docs:
        if crc32(str(i).encode()) % 7 != 2:
            counts.update([*w, b"\n"])
    total = sum(counts.values())
    expected = {i: (crc32(str(i).encode()) % 7 == 2, len(w) + 1, sum(counts[x] > 0 for x in [*w, b"\n"]), total,
                    sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in [*w, b"\n"])) for i, w in docs}
    rows = queries.document_probabilities(spark, tables(folder)).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert tuple(r)[1:5] == expected[r.doc_id][:4]
        assert r.base_score == pytest.approx(expected[r.doc_id][4])
    # Texts that were not learned need far less than the 4.1 bits that a byte has without context.
    n_bytes = {i: len(b" ".join(w)) + 1 for i, w in docs}
    held = [r for r in rows if r.held_out]
    assert -sum(r.score for r in held) * math.log2(10) < 2.9 * sum(n_bytes[r.doc_id] for r in held)

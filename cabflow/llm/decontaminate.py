"""Benchmark decontamination with a generalised suffix automaton over the items' words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.tables import stored
from cabflow.llm.text import _TO_WORDS, as_bytes, small_batches, words_of


class SuffixAutomaton:
    """All runs of consecutive words of some items, and which windows of which items end where.

    A window is `window` consecutive words of an item, or the whole of a
    shorter item.  `marks[state]` lists (length, items) of the windows that
    are suffixes of the state's runs.
    """

    def __init__(self, items: list[tuple[object, bytes | None]], window: int):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.vocabulary: dict[bytes, int] = {}
        coded = [(i, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(t)]) for i, t in items]
        for _, words in coded:
            last = 0
            for w in words:
                last = self._extend(last, w)
        own: dict[int, dict[int, set]] = {}
        for item, words in coded:
            size = min(window, len(words))
            state = length = 0
            for at, w in enumerate(words):
                state, length = self.step(state, length, w)
                while length > size:
                    length = size
                while self.length[self.link[state]] >= length:
                    state = self.link[state]
                if at + 1 >= size:
                    own.setdefault(state, {}).setdefault(size, set()).add(item)
        self.marks: list[list[tuple[int, set]]] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.marks[state] = list(own.get(state, {}).items()) + self.marks[self.link[state]]
        self.shortest = min((min(window, len(w)) for _, w in coded if w), default=0)

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of `state`'s longest run followed by `word`, taken out of a longer one if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._new(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """State and length of the longest match that ends with `word`."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        if word in self.next[state]:
            return self.next[state][word], length + 1
        return 0, 0

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie inside a window's occurrence, and the items whose windows occur."""
        hit, items = np.zeros(len(words), bool), set()
        codes = np.fromiter((self.vocabulary.get(w, -1) for w in words), np.int64, len(words))
        # Only runs of known words that are long enough for a window can hold one.
        edges = np.flatnonzero(np.diff(np.concatenate([[False], codes >= 0, [False]]).astype(np.int8)))
        for start, end in edges.reshape(-1, 2):
            if end - start < self.shortest:
                continue
            state = length = 0
            for at, word in enumerate(codes[start:end].tolist(), start + 1):
                state, length = self.step(state, length, word)
                for size, found in self.marks[state]:
                    if size <= length:
                        hit[at - size : at] = True
                        items |= found
        return hit, items


def _spans(hit: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).reshape(-1, 2)


def _match(batches: Iterator[pa.RecordBatch], automaton) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        n_words, spans, items = [], [], []
        for text, old, known in zip(as_bytes(batch.column("text")), batch.column("spans").to_pylist(),
                                    batch.column("items").to_pylist()):
            words = words_of(text)
            hit, found = automaton.value.scan(words)
            for s in old:
                hit[s["start"] : s["end"]] = True
            n_words.append(len(words))
            spans.append([{"start": a, "end": b} for a, b in _spans(hit).tolist()])
            items.append(sorted(found.union(known) - {None}))
        for name, values in (("n_words", n_words), ("spans", spans), ("items", items)):
            at = batch.schema.get_field_index(name)
            batch = batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))
        yield batch


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = 100_000,
                       then: Callable | None = None) -> DataFrame:
    """(doc_id, text, n_words, spans, items): where windows of benchmark items occur in each document.

    Words are runs of ASCII letters and digits and non-ASCII characters, with
    A-Z lower-cased.  `spans` are half-open ranges of word positions inside
    occurring windows, `items` the item_ids (as strings) with such windows.

    The benchmark is taken in blocks of about `block_words` words, each small
    enough for one broadcast automaton; every document passes every block.
    Null and empty texts have no words; an item without words, or an empty
    benchmark, matches nothing; an item without item_id matches unnamed.

    `then` may turn the batches of the result into others with its columns
    in the same step, which spares a second pass through Python.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.encode("text", "UTF-8").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // (6 * block_words)) or 1
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        automaton = docs.sparkSession.sparkContext.broadcast(
            SuffixAutomaton([(r.item_id, bytes(r.text) if r.text else None) for r in rows], window))
        last = then if then and block == blocks - 1 else lambda it: it
        found = found.mapInArrow(lambda it, a=automaton, last=last: last(_match(it, a)), found.schema)
        if blocks > 1:
            found = stored(found, "contamination")
    return found


def _cut(batches: Iterator[pa.RecordBatch], least: int, most: float) -> Iterator[pa.RecordBatch]:
    """Rows without their long spans; those that have more than the share `most` of their words in them go."""
    for batch in batches:
        texts, kept = [], []
        for text, n, spans in zip(as_bytes(batch.column("text")), batch.column("n_words").to_pylist(), batch.column("spans").to_pylist()):
            spans = [s for s in spans if s["end"] - s["start"] >= least]
            kept.append(sum(s["end"] - s["start"] for s in spans) <= most * n)
            if spans and kept[-1]:
                places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_TO_WORDS))]
                edges = [0] + [x for s in spans for x in (places[s["start"]][0], places[s["end"] - 1][1])] + [len(text)]
                text = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            texts.append(None if text is None else text.decode())
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).filter(pa.array(kept, pa.bool_()))


def remove_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, shortest_span: int = 1,
                         max_coverage: float = 0.5) -> DataFrame:
    """`docs` without the benchmark's passages.

    Spans of at least `shortest_span` words are cut out of the text.  A
    document goes as a whole when they cover more than `max_coverage` of its
    words.  `docs` needs doc_id and text; its other columns pass unchanged,
    except that n_chars, if there, follows the new text.
    """
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc_id"), "text")
    cut = find_contamination(rows, benchmark, window, then=lambda it: _cut(it, shortest_span, max_coverage))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return cut.select(*[new[c].alias(c) if c in new else F.col("doc_id")[c].alias(c) for c in docs.columns])

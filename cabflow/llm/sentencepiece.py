"""N-best piece segmentation of texts, and its way back."""

from __future__ import annotations

import heapq
import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabflow.llm.text import small_batches

_CACHE = 300_000  # words remembered by a worker
_LONG = 32
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_WORDS = re.compile("\n| *[^ \n]+| +")


@dataclass
class PieceModel:
    """Pieces with their scores; a character outside them is spelt in byte pieces.

    A text's best segmentation has the highest sum of scores.  The scores are
    the model file's: log-probabilities, or in a merge-built vocabulary the
    negated merge rank.  A spelt character costs `unknown`.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown: float
    starts: set[str]
    spelt: dict[int, bytes]
    known: dict[str, int] = field(default_factory=dict)  # row of each remembered word in the arrays below
    row_ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))  # best ids of all rows in turn
    row_ends: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    row_score: np.ndarray = field(default_factory=lambda: np.zeros(0))
    row_loss: np.ndarray = field(default_factory=lambda: np.zeros(0))  # by how much the next best way is worse
    best_n: dict[tuple[str, int], list] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        from sentencepiece import SentencePieceProcessor

        file = SentencePieceProcessor(model_file=path)
        every = range(file.get_piece_size())
        names = [file.id_to_piece(i).replace("\u2581", " ") for i in every]
        by_byte = {names[i]: i for i in every if file.is_byte(i)}
        if len(by_byte) != 256:
            raise ValueError("the model needs a piece for every byte")
        other = {i for i in every if file.is_control(i) or file.is_unknown(i) or file.is_unused(i)} | set(by_byte.values())
        ids = {names[i]: i for i in every if i not in other}
        if any("\n" in p[1:] or " " in p.lstrip(" ") for p in ids):
            raise ValueError("the model has pieces that reach over the start of a word or line")
        scores = {p: file.get_score(i) for p, i in ids.items()}
        byte_ids = [by_byte[f"<0x{b:02X}>"] for b in range(256)]
        spelt = {i: p.encode() for p, i in ids.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        return cls(ids, scores, byte_ids, min(scores.values()) - 10, {p[:k] for p in ids for k in range(1, len(p) + 1)}, spelt)

    def lattice(self, word: str) -> tuple[list[list[tuple[int, float]]], list[float]]:
        """For each place, the pieces that end there (start, score), and the best score of what comes before it."""
        ending: list[list[tuple[int, float]]] = [[] for _ in range(len(word) + 1)]
        best = [0.0] + [-np.inf] * len(word)
        for start in range(len(word)):
            single = False
            for end in range(start + 1, len(word) + 1):
                piece = word[start:end]
                if piece not in self.starts:
                    break
                if (score := self.scores.get(piece)) is not None:
                    single |= end == start + 1
                    ending[end].append((start, score))
                    if best[start] + score > best[end]:
                        best[end] = best[start] + score
            if not single:
                ending[start + 1].append((start, self.unknown))
                best[start + 1] = max(best[start + 1], best[start] + self.unknown)
        return ending, best

    def search(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The `n` best segmentations (score, ids), best first.

        Walks the lattice backwards from the end.  What the forward pass found
        to be the best score up to a place is exactly what a path that has
        come back to it can still gain, so paths complete in order of score.
        None of the best `n` needs a place that `n` better paths have come
        through, which bounds the walk where many ways tie.  Ties go to the
        path found first.
        """
        ending, best = self.lattice(word)
        order, out = itertools.count(), []
        agenda, visits = [(-best[-1], next(order), len(word), 0.0, None)], [0] * (len(word) + 1)
        while agenda and len(out) < n:
            _, _, place, gained, path = heapq.heappop(agenda)
            visits[place] += 1
            if visits[place] > n:
                continue
            if place == 0:
                ids = []
                while path:
                    (start, end), path = path
                    ids += self.spell(word[start:end])
                out.append((gained, ids))
                continue
            for start, score in ending[place]:
                total = gained + score
                heapq.heappush(agenda, (-(best[start] + total), next(order), start, total, ((start, place), path)))
        return out

    def spell(self, piece: str) -> list[int]:
        found = self.ids.get(piece)
        return [found] if found is not None else [self.byte_ids[b] for b in piece.encode()]

    def _solve(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best ids in turn, how many, their score and the loss of the next best way, for all words at once.

        The forward scores, those of the way on to the end, and from both the
        best path that leaves the best one, come from steps over the length
        of the words.  `words` must be sorted, longest first.
        """
        keys, scores, ids, longest = self.table
        sizes = np.array([len(w) for w in words])
        first = np.cumsum(sizes) - sizes
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        left = np.repeat(first + sizes, sizes) - np.arange(len(chars))
        at, h, found = np.arange(len(chars)), np.zeros(len(chars), np.uint64), []
        for size in range(longest):
            inside = left[at] > size
            at = at[inside]
            h = h[inside] * _PRIME + chars[at + size]
            row = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
            hit = keys[row] == h
            at, h = at[hit], h[hit]
            found.append((at, row[hit]))
        longest = max((k + 1 for k, (_, row) in enumerate(found) if np.isfinite(scores[row]).any()), default=1)
        score, piece = np.full((len(chars), longest), -np.inf), np.full((len(chars), longest), -1, np.int32)
        for size, (at, row) in enumerate(found[:longest]):
            score[at, size], piece[at, size] = scores[row], ids[row]
        score[np.isneginf(score[:, 0]), 0] = self.unknown
        node = first + np.arange(len(words))  # a word has one more node than characters
        before, after = np.full((2, len(chars) + len(words) + longest), -np.inf)
        before[node], after[node + sizes] = 0, 0
        step, reach = np.zeros(len(before), np.int64), np.arange(1, longest + 1)
        for k in range(sizes[0]):
            n = node[: np.count_nonzero(sizes > k)] + k
            total = before[n][:, None] + score[first[: len(n)] + k]
            for size in range(1, longest + 1):
                better = total[:, size - 1] > before[n + size]
                to = n[better] + size
                before[to], step[to] = total[better, size - 1], size
        for k in range(sizes[0] - 1, -1, -1):
            n = node[: np.count_nonzero(sizes > k)] + k
            after[n] = (score[first[: len(n)] + k] + after[n[:, None] + reach]).max(axis=1)
        place = np.arange(len(chars)) + np.repeat(np.arange(len(words)), sizes)
        detour = before[place][:, None] + score + after[place[:, None] + reach]
        end, open_, path = sizes.copy(), np.arange(len(words)), []
        while len(open_):
            size = step[node[open_] + end[open_]]
            end[open_] -= size
            start = first[open_] + end[open_]
            detour[start, size - 1] = -np.inf
            path.append(np.stack([start, piece[start, size - 1]]))
            open_ = open_[end[open_] > 0]
        start, chosen = np.concatenate(path, axis=1)
        order = np.argsort(start)
        start, chosen = start[order], chosen[order]
        if (chosen < 0).any():
            spelt = [self.spell(chr(c)) if i < 0 else [i] for i, c in zip(chosen.tolist(), chars[start].tolist())]
            start, chosen = np.repeat(start, [len(x) for x in spelt]), np.array(list(itertools.chain.from_iterable(spelt)))
        counts = np.diff(np.searchsorted(start, np.append(first, len(chars))))
        best = before[node + sizes]
        return chosen.astype(np.int32), counts, best, best - np.maximum.reduceat(detour.max(axis=1), first)

    def _search_long(self, word: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        ways = self.search(word, 2)
        loss = ways[0][0] - ways[1][0] if len(ways) > 1 else np.inf
        return np.array(ways[0][1], np.int32), np.array([len(ways[0][1])]), np.array([ways[0][0]]), np.array([loss])

    def learn(self, words: list[str]) -> None:
        """Give every word a row."""
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > _CACHE:
            self.known, self.row_ids, self.row_ends = {}, self.row_ids[:0], self.row_ends[:1]
            self.row_score, self.row_loss, new = self.row_score[:0], self.row_loss[:0], set(words)
        new = sorted(new, key=len, reverse=True)
        long = sum(len(w) > _LONG for w in new)
        solved = [self._search_long(w) for w in new[:long]]
        solved += [self._solve(new[k : k + 10_000]) for k in range(long, len(new), 10_000)]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            ids, counts, score, loss = (np.concatenate(x) for x in zip(*solved))
            self.row_ids = np.concatenate([self.row_ids, ids])
            self.row_ends = np.concatenate([self.row_ends, self.row_ends[-1] + np.cumsum(counts)])
            self.row_score, self.row_loss = np.append(self.row_score, score), np.append(self.row_loss, loss)

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Hashes of all beginnings of pieces, sorted, with the score and id of those that are pieces."""
        starts = sorted(self.starts)
        hashes = np.zeros(len(starts), np.uint64)
        for k in range(longest := max(map(len, starts))):
            own = np.array([ord(p[k]) if len(p) > k else 0 for p in starts], np.uint64)
            hashes = np.where(own > 0, hashes * _PRIME + own, hashes)
        order = np.argsort(hashes)
        scores = np.array([self.scores.get(p, -np.inf) for p in starts])
        return hashes[order], scores[order], np.array([self.ids.get(p, -1) for p in starts])[order], longest

    def encode(self, texts: list[str], n: int) -> Iterator[tuple[np.ndarray, float, list[dict]]]:
        """Ids and score of each text's best segmentation, and the next n-1 as changes to it.

        No piece reaches over the start of a word, so a segmentation falls
        apart by words.  The next best of a text can only change the n-1
        words whose next way costs least; these alone are searched further.
        """
        split = [split_words(t) for t in texts]
        self.learn(list(itertools.chain.from_iterable(split)))
        for words in split:
            rows = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            starts, sizes = self.row_ends[rows], self.row_ends[rows + 1] - self.row_ends[rows]
            ends = np.cumsum(sizes)
            ids = self.row_ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
            score = float(self.row_score[rows].sum())
            yield ids, score, self._next_best(words, rows, ids, ends - sizes, ends, score, n) if n > 1 else []

    def _next_best(self, words, rows, ids, starts, ends, score: float, n: int) -> list[dict]:
        loss = self.row_loss[rows]
        cheap = np.argpartition(loss, n - 2)[: n - 1] if len(loss) >= n else np.arange(len(loss))
        combined = [(0.0, [])]
        for at in sorted(cheap[np.isfinite(loss[cheap])].tolist()):
            if (ways := self.best_n.get((words[at], n))) is None:
                if len(self.best_n) >= _CACHE // 4:
                    self.best_n.clear()
                ways = self.best_n[words[at], n] = self.search(words[at], n)
            best = ids[starts[at] : ends[at]].tolist()
            options = [(w - self.row_score[rows[at]], (at, i)) for w, i in ways if i != best]
            combined = heapq.nlargest(n, combined + [(a + b, [*old, new]) for a, old in combined for b, new in options],
                                      key=lambda c: c[0])
        return [{"score": score + float(delta), "changes": [{"start": int(starts[at]), "end": int(ends[at]), "ids": new}
                                                            for at, new in changes]} for delta, changes in combined[1:]]

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation, without the space that encoding put before it."""
        return b"".join([self.spelt[i] for i in ids]).decode()[1:]


def split_words(text: str) -> list[str]:
    """Line breaks, and words with the spaces before them; the text gets a space in front."""
    if not text:
        return []
    if "  " in text or text[0] == " " or "\0" in text:
        return _WORDS.findall(" " + text)
    return [w for w in (" " + text).replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") if w]


def encode_texts(docs: DataFrame, model_file: str, n_best: int = 4) -> DataFrame:
    """`docs` (as the struct `row`) with ids, score, next_best and exact.

    `ids` is the best segmentation of the whole text.  `next_best` holds the
    following `n_best` - 1, best first, each as its score and the ranges of
    `ids` that it replaces.  `exact` tells that decoding `ids` gave the text
    back.  White space is kept as it is, and characters that no piece covers
    are spelt in bytes, so it always should.  Null texts count as empty: no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel.load(model_file))  # each worker remembers its words
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")
    kind = StructType(rows.select("row").schema.fields + StructType.fromDDL(
        "ids array<int>, score double, exact boolean,"
        "next_best array<struct<score:double,changes:array<struct<start:int,end:int,ids:array<int>>>>>").fields)
    change = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("ids", pa.list_(pa.int32()))])
    following = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in small_batches(batches, 200):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids, scores, others = zip(*model.encode(texts, n_best)) if texts else ([], [], [])
            exact = [model.decode(i.tolist()) == t for i, t in zip(ids, texts)]
            ends = np.cumsum([0, *map(len, ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))),
                 pa.array(scores, pa.float64()), pa.array(exact, pa.bool_()), pa.array(others, following)], names=kind.names)

    return rows.mapInArrow(run, kind)


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """`encoded` (as the struct `row`) with the text that its column ids stands for; null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(PieceModel.load(model_file))
    rows = encoded.select(F.struct(*[c for c in encoded.columns if c != "ids"]).alias("row"), "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 200):
            texts = [None if ids is None else shared.value.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    return rows.mapInArrow(run, rows.select("row").schema.add("text", "string"))

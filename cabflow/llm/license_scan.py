"""Licence notices in documents: winnowed fingerprints find candidates, banded alignment measures them."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.license_templates import NOTICES, common_templates, license_names
from cabflow.llm.text import _TO_WORDS, as_bytes, hashes, shingles, small_batches, words_of

# Words that alone tell a licence from its variants or turn a notice round, besides versions and other words with digits.
_NAMES = (
    "affero agpl alike apache artistic attribution boost bsd cc cddl commercial derivative derivatives derivs domain eclipse epl "
    "general gfdl gpl isc lesser lgpl library mit modified mozilla mpl nc nd new noderivatives noderivs noncommercial original "
    "revised sa sharealike sil simplified unlicense zero zlib isn never no not wasn"
)
# Words that deny the notice right after them; a new line or sentence in between parts them.
_NOT = re.compile(rb"(?i)(?:\b(?:not|never|no longer)|n(?:'|\xe2\x80\x99)t)(?: +(?:licensed|released|distributed|available))? +$")
_NOT_BYTES = 60
_JOINS = {b"and", b"or", b"the", b"a", b"under"}
_TITLE_BYTES = 100
_LONGEST_NAME = 20
_TELLING = re.compile(rf"(?<!\S)(?:\S*[0-9]\S*|{'|'.join(_NAMES.split())})(?!\S)".encode())
# A longer template differs from its variants in more than a word.
_NOTICE_WORDS = 100


def telling(words: list[bytes]) -> set[bytes]:
    """The words that name a licence, its variant or its version."""
    return set(_TELLING.findall(b" ".join(words)))


def denied(text: bytes, at: int) -> bool:
    """Whether the words before byte `at` deny what follows in their sentence."""
    return bool(_NOT.search(text[max(0, at - _NOT_BYTES) : at]))


def named_at(words: list[bytes], at: int, names: dict[tuple, str]) -> int:
    """How many words from place `at` on make the longest known name."""
    longest = min(len(words) - at, _LONGEST_NAME)
    return next((n for n in range(longest, 0, -1) if tuple(words[at : at + n]) in names), 0)


def also_named(words: list[bytes], at: int, names: dict[tuple, str]) -> Iterator[tuple[str, int, int]]:
    """(licence, start, end) of each name that "and" or "or" ties to the one ending at place `at`."""
    while True:
        at += 2 if words[at : at + 2] == [b"or", b"later"] else words[at : at + 1] == [b"only"]
        start = at
        while start < len(words) and words[start] in _JOINS:
            start += 1
        size = named_at(words, start, names)
        if start == at or not size:
            return
        at = start + size
        yield names[tuple(words[start:at])], start, at


def titles(text: bytes, names: dict[tuple, str]) -> Iterator[tuple[str, int, int, int]]:
    """(licence, first byte of the line, start and end in its words) of lines like "MIT License" or "License: GPLv3"."""
    done = -1
    for hit in re.finditer(rb"licen[cs]e", text.translate(_TO_WORDS)):
        low = max(0, hit.start() - _TITLE_BYTES)
        first = text.rfind(b"\n", low, hit.start()) + 1 or low
        last = text.find(b"\n", hit.end(), hit.end() + _TITLE_BYTES)
        last = len(text) if last < 0 else last
        if first <= done or (first == low > 0 and text[low - 1] != 10) or last - first > 2 * _TITLE_BYTES:
            continue
        done, words = first, words_of(text[first:last])
        lead = 0
        while lead < len(words) and words[lead] in (b"the", b"license", b"licence"):
            lead += 1
        size = named_at(words, lead, names)
        end = max([lead + size, *(e for _, _, e in also_named(words, lead + size, names))])
        if size and set(words[end:]) <= {*words[lead:end], b"only", b"or", b"later"}:
            yield names[tuple(words[lead : lead + size])], first, lead, lead + size


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Places of each window's smallest hash; texts that share `window` grams in a row share one of them."""
    if len(grams) <= window:
        return np.array([grams.argmin()]) if len(grams) else np.zeros(0, int)
    views = np.lib.stride_tricks.sliding_window_view(grams, window)
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def align(template: list[int], words: list[int], shift: int, band: int) -> tuple[float, int, int, int]:
    """(score, matched words, start, end) of the best alignment of the template that stays within `band` of a diagonal.

    A matched word counts 1, a replaced, added or missing one -0.5; word i of
    the template stands near place i + shift.
    """
    row: dict[int, tuple[float, int, int]] = {}
    best = (0.0, 0, 0, 0)
    for i, word in enumerate(template):
        new: dict[int, tuple[float, int, int]] = {}
        for j in range(max(0, i + shift - band), min(len(words), i + shift + band + 1)):
            score, matched, start = row.get(j - 1, (0.0, 0, j))
            same = words[j] == word
            ways = [(score + 1, matched + 1, start) if same else (score - 0.5, matched, start), (0.0, 0, j + 1)]
            ways += [(w[0] - 0.5, *w[1:]) for w in (row.get(j), new.get(j - 1)) if w]
            new[j] = max(ways, key=lambda w: w[0])
            if new[j][0] > best[0]:
                best = (*new[j], j + 1)
        row = new
    return best


class TemplateIndex:
    """Words of some templates and an inverted index of their winnowed fingerprints."""

    def __init__(self, templates: list[tuple[str, bytes]], gram: int, window: int):
        self.gram, self.names = gram, [n for n, _ in templates]
        split = [words_of(t) for _, t in templates]
        self.words = [hashes(w) for w in split]
        self.telling = [telling(w) if len(w) <= _NOTICE_WORDS else None for w in split]
        found = [(h[p], k, p) for k, w in enumerate(self.words) for h in [shingles(w, gram)] for p in winnow(h, window)]
        found.sort(key=lambda f: f[0])
        self.keys = np.array([f[0] for f in found], np.uint64)
        self.owner, self.place = (np.array([f[c] for f in found], np.int64) for c in (1, 2))

    def scan(self, text: list[bytes], words: np.ndarray, band: int, least: float) -> list[tuple[float, str, int, float, int, int]]:
        """(score, template, matched words, coverage, start, end) of each match, as places of words; `words` are hashes of `text`."""
        grams = shingles(words, self.gram)
        low, high = np.searchsorted(self.keys, grams), np.searchsorted(self.keys, grams, "right")
        hits = {(int(self.owner[r]), int(at - self.place[r])) for at in np.flatnonzero(high > low) for r in range(low[at], high[at])}
        out, done = set(), {}
        for template, shift in sorted(hits):
            if shift <= done.get(template, -np.inf):
                continue  # the alignment before this one has taken in its diagonal
            own, names = self.words[template], self.telling[template]
            near = min(band, len(own) // 2)
            base, stop = max(0, shift - near), shift + near + len(own) + near
            if min(stop, len(words)) - base < least * len(own) or (names and not names <= telling(text[base:stop])):
                continue
            if len(own) > _NOTICE_WORDS and _in_reach(own, words, shift, 2 * near) < least * len(own):
                continue
            done[template] = shift + near
            score, matched, start, end = align(own.tolist(), words[base:stop].tolist(), shift - base, 2 * near)
            start, end = base + start, base + end
            if matched >= least * len(own) and (names is None or names == telling(text[start:end])):
                out.add((score, self.names[template], matched, matched / len(own), start, end))
        return list(out)


def _in_reach(template: np.ndarray, words: np.ndarray, shift: int, band: int) -> int:
    """How many words of the template stand within `band` of their place: no alignment matches more."""
    reach = np.zeros(len(template), bool)
    for by in range(shift - band, shift + band + 1):
        low, high = max(0, -by), min(len(template), len(words) - by)
        if low < high:
            reach[low:high] |= template[low:high] == words[low + by : high + by]
    return int(reach.sum())


def best_apart(matches: list[tuple]) -> list[tuple]:
    """Of matches that overlap, the one with the best score; in the order of the text."""
    kept: list[tuple] = []
    for match in sorted(matches, key=lambda m: (-m[0], -m[3], m[1], m[4])):
        if all(match[5] <= k[4] or k[5] <= match[4] for k in kept):
            kept.append(match)
    return sorted(kept, key=lambda m: m[4])


def scan_licenses(docs: DataFrame, templates: DataFrame | None = None, gram: int = 3, window: int = 2, band: int = 4,
                  least: float = 0.8, block_rows: int = 2000, names: dict[str, str] | None = None) -> DataFrame:
    """One row per notice found: doc_id, license, matched_words, coverage, start and end (characters), matched_text.

    `templates` (license, text) defaults to `common_templates`.  It is taken in
    blocks of about `block_rows`, each of which makes one broadcast index.
    Any run of `gram + window - 1` words shared with a template makes it a
    candidate; it counts where at least `least` of its words align in order
    and, in a notice, the words that name licence and version are the same.
    Where matches overlap, the best-aligned one is the notice, and one that
    "not" or the like denies is none.  `names` (licence by name; those of the
    common templates if these are used) adds licences named with "and" or "or"
    after a notice, and lines that hold nothing but a name.  A template without
    words matches nothing, as do null and empty texts.
    """
    spark = docs.sparkSession
    if names is None:
        names = license_names() if templates is None else {}
    known = {tuple(words_of(name.encode())): license for name, license in names.items()}
    if templates is None:
        templates = spark.createDataFrame(common_templates(), "license string, text string")
    templates = templates.where("text is not null").select(F.col("license").cast("string").alias("license"), "text").distinct()
    kind = docs.select("doc_id").schema.add("license", "string").add("matched_words", "long").add("coverage", "double")
    kind = kind.add("start", "long").add("end", "long").add("matched_text", "string")
    blocks, indexes = max(1, -(-templates.count() // block_rows)), []
    for block in range(blocks):
        rows = templates.where(F.pmod(F.xxhash64("license", "text"), F.lit(blocks)) == block).collect()
        indexes.append(spark.sparkContext.broadcast(TemplateIndex(
            sorted((r.license or "", r.text.encode()) for r in rows if words_of(r.text.encode())), gram, window)))
    return docs.select("doc_id", "text").mapInArrow(lambda it: _scan(it, indexes, known, band, least, kind.names), kind)


def _named(license: str, kind: str, start: int, end: int) -> tuple[float, str, int, float, int, int]:
    return float(end - start), f"{license} {kind}", end - start, 1.0, start, end


def _scan(batches: Iterator[pa.RecordBatch], indexes: list, known: dict[tuple, str], band: int, least: float,
          names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        rows, out = [], []
        for k, text in enumerate(as_bytes(batch.column("text"))):
            if not (words := words_of(text)):
                continue
            hashed = hashes(words)
            matches = [m for i in indexes if len(i.value.keys) for m in i.value.scan(words, hashed, band, least)]
            alone = list(titles(text, known)) if known else []
            if not matches and not alone:
                continue
            places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_TO_WORDS))]
            matches = [m for m in matches if m[5] - m[4] > _NOTICE_WORDS or not denied(text, places[m[4]][0])]
            for name, first, start, end in alone:
                before = bisect_left(places, (first, 0))
                matches.append(_named(name, "notice", before + start, before + end))
            for match in best_apart(matches) if known else []:
                kind = match[1].rpartition(" ")[2]
                if kind in ("notice", "tag"):
                    matches += [_named(name, kind, start, end) for name, start, end in also_named(words, match[5], known)]
            matches = best_apart(matches)
            for _, name, matched, coverage, start, end in matches:
                a, b = places[start][0], places[end - 1][1]
                rows.append(k)
                at = len(text[:a].decode())
                out.append((name, matched, coverage, at, at + len(text[a:b].decode()), text[a:b].decode()))
        types = (pa.string(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.string())
        columns = zip(*out) if out else [[]] * 6
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())),
                                          *(pa.array(c, t) for c, t in zip(columns, types))], names=names)

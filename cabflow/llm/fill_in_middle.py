"""Fill-in-the-middle training texts: two cuts at token ends, located by ranks in a wavelet matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.text import as_bytes, batches_by_size

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = (b"<P>", b"<S>", b"<M>")

# Classes of the bytes of a text.  A character of several bytes is one head and its tails.
INNER, WORD_END, BLANK, LINE_END, TAIL, TAIL_WORD_END = range(6)
LEVELS = 3
TAILS = (TAIL, TAIL_WORD_END)
# What a token ends with, by the unit that texts are cut at.
ENDS = {"word": (WORD_END, TAIL_WORD_END), "line": (LINE_END,)}

_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[[9, 10, 11, 12, 13, 32]] = True


def byte_classes(chars: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of every byte; `ends` are the places where texts stop."""
    blank = _IS_BLANK[chars]
    before_gap = np.append(blank[1:], True)
    before_gap[ends[ends > 0] - 1] = True
    kinds = (~blank & before_gap).astype(np.uint8)
    kinds[blank] = BLANK
    kinds[chars == 10] = LINE_END
    kinds[(chars & 0xC0) == 0x80] += TAIL
    return kinds


class WaveletMatrix:
    """A sequence of small numbers that counts any of them up to any place in a few steps.

    Level by level, from the highest bit, the sequence is split into the
    numbers without and with that bit, order kept.  Only the bits are stored,
    with a running count for every 64 of them.
    """

    def __init__(self, values: np.ndarray, levels: int):
        self.size, self.levels = len(values), []
        for level in reversed(range(levels)):
            bits = (values >> level & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            words = np.zeros(len(bits) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((words, counts, len(bits) - int(counts[-1])))
            values = np.concatenate([values[~bits], values[bits]])

    def rank(self, value: int, places: np.ndarray) -> np.ndarray:
        """How often `value` stands before each of `places`."""
        low, high = np.zeros(1, np.int64), places
        for level, (words, counts, zeros) in zip(reversed(range(len(self.levels))), self.levels):
            below = [counts[p >> 6] + np.bitwise_count(words[p >> 6] & ((np.uint64(1) << (p & 63).astype(np.uint64)) - np.uint64(1)))
                     for p in (low, high)]
            low, high = [zeros + b for b in below] if value >> level & 1 else [p - b for p, b in zip((low, high), below)]
        return high - low

    def count(self, values: tuple[int, ...], places: np.ndarray) -> np.ndarray:
        """How many of `values` stand before each of `places`."""
        return sum(self.rank(v, places) for v in values)

    def select(self, values: tuple[int, ...], nth: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first place in low..high with `nth` of `values` before it, or `high`, by bisection on the counts."""
        while (low < high).any():
            half = (low + high) // 2
            enough = self.count(values, half) >= nth
            low, high = np.where(enough | (low >= high), low, half + 1), np.where(enough, half, high)
        return low


def cut_texts(texts: list[bytes], draws: np.ndarray, unit: str = "word") -> tuple[np.ndarray, ...]:
    """For each text its number of tokens, both cuts (in bytes), and the characters before and between them.

    A token is a `unit` with the blanks before it; what follows the last one
    is a token too.  The cuts stand after draws % (tokens + 1) tokens.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    stops = np.cumsum(sizes)
    starts = stops - sizes
    chars = np.frombuffer(b"".join([*texts, b"\n"]), np.uint8)
    matrix = WaveletMatrix(byte_classes(chars, stops), LEVELS)
    ends = ENDS[unit]
    before, upto = matrix.count(ends, starts), matrix.count(ends, stops)
    # The last token has no end of its own where something follows the last unit.
    last = matrix.count(ends, np.maximum(stops - 1, starts))
    tokens = upto - before + ((sizes > 0) & (last == upto))
    taken = np.sort(draws % (tokens + 1)[:, None], axis=1)
    cuts = [matrix.select(ends, before + k, starts, stops) for k in taken.T]
    heads = [p - matrix.count(TAILS, p) for p in (starts, *cuts)]
    return tokens, cuts[0] - starts, cuts[1] - starts, heads[1] - heads[0], heads[2] - heads[1]


def _arranged(batches: Iterator[pa.RecordBatch], unit: str, rate: int, suffix_first: int) -> Iterator[pa.RecordBatch]:
    for batch in batches_by_size(batches):
        texts = [t or b"" for t in as_bytes(batch.column("text"))]
        draws = np.array(batch.column("draws").to_pylist(), np.int64).reshape(-1, 4)
        tokens, one, two, before, between = cut_texts(texts, draws[:, :2], unit)
        forms, outputs = [], []
        for text, a, b, (cut, order) in zip(texts, one.tolist(), two.tolist(), (draws[:, 2:] % 100).tolist()):
            if not text or cut >= rate or any(m in text for m in _MARKS):
                forms.append("plain")
                outputs.append(text)
            elif order < suffix_first:
                forms.append("spm")
                outputs.append(b"".join((b"<S>", text[b:], b"<P>", text[:a], b"<M>", text[a:b])))
            else:
                forms.append("psm")
                outputs.append(b"".join((b"<P>", text[:a], b"<S>", text[b:], b"<M>", text[a:b])))
        plain = np.array([f == "plain" for f in forms])
        yield pa.RecordBatch.from_pydict({
            "row": batch.column("row"), "n_tokens": pa.array(tokens, pa.int64()), "form": pa.array(forms),
            "prefix_chars": pa.array(before, pa.int64(), mask=plain), "middle_chars": pa.array(between, pa.int64(), mask=plain),
            "output": pa.array(outputs, pa.binary()).cast(pa.string())})


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80, unit: str = "word") -> DataFrame:
    """`docs` (as the struct `row`) with n_tokens, form, prefix_chars, middle_chars and output.

    `rate` percent of the texts are cut twice at token ends, and `suffix_first`
    percent of those put the suffix before the prefix (form spm, else psm);
    the others stay as they are (plain).  Marks stand before each part, so a
    text that holds one itself stays plain, as does an empty one.  `unit` is
    word or line.

    All draws come from a hash of `seed` and doc_id: a task that runs again
    gives the same output, and rows that repeat a doc_id share their draws.
    A null doc_id draws like an empty one; a null text is an empty text.
    """
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(hashed, k, 8), 16, 10).cast("long") for k in (1, 9, 17, 25)])
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text", draws.alias("draws"))
    kind = (rows.select("row").schema.add("n_tokens", "long").add("form", "string").add("prefix_chars", "long")
            .add("middle_chars", "long").add("output", "string"))
    return rows.mapInArrow(lambda it: _arranged(it, unit, rate, suffix_first), kind)


def restore_text(output: Column, form: Column) -> Column:
    """The text from which `output` was made."""
    part = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "plain", output)
            .when(form == "spm", F.concat(part[2], part[3], part[1]))
            .otherwise(F.concat(part[1], part[3], part[2])))

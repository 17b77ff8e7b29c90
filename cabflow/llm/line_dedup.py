"""Repeated lines across documents, found through levelled sorted runs of line hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.tables import stored
from cabflow.llm.text import as_bytes, small_batches

_BLANK = b" \t\n\r\x0b\x0c"


def line_key(line: bytes, least: int) -> bytes | None:
    """Hash of a stripped line with A-Z lower-cased; None below `least` code points."""
    line = line.strip(_BLANK)
    if len(line) < least or len(line) < 4 * least and len(line.decode()) < least:
        return None
    return xxhash.xxh3_128_digest(line.lower())


def _keys(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        ids, keys = [], []
        for i, text in zip(batch.column("id").to_pylist(), as_bytes(batch.column("text"))):
            own = {line_key(x, least) for x in (text or b"").split(b"\n")} - {None}
            ids += [i] * len(own)
            keys += own
        yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.binary()), "id": pa.array(ids, pa.int64())})


class LineRuns:
    """An index of lines: for each key, how many documents hold it and the largest of their ids.

    A new batch is anti-joined with the runs.  Keys that none of them holds
    become a run of their own, sorted by key, on level 0, so a key stands in
    one run only; the others are counted apart in `repeats`, which stays small
    as most lines never come back.  When a level holds `fanout` runs they are
    compacted into one run of the next level, so a key is rewritten a number
    of times that grows with the logarithm of the corpus.  `runs` (level,
    table) and `repeats` are the whole state.
    """

    def __init__(self, runs: list[tuple[int, DataFrame]] | None = None, repeats: list[DataFrame] | None = None, fanout: int = 4):
        self.runs, self.repeats, self.fanout = list(runs or []), list(repeats or []), fanout

    def _known(self) -> DataFrame:
        return reduce(DataFrame.union, [t for _, t in self.runs])

    def add(self, keys: DataFrame) -> None:
        """Add a batch of (key, id) rows, one for each distinct key of a document."""
        fresh = keys.groupBy("key").agg(F.count("*").alias("docs"), F.max("id").alias("last"))
        if self.runs:
            own, known = stored(fresh, "line-batch"), self._known().select("key")
            self.repeats.append(stored(own.join(known, "key", "left_semi"), "line-repeats"))
            fresh = own.join(known, "key", "left_anti")
        self.runs.append((0, stored(fresh.sortWithinPartitions("key"), "line-run")))
        level = 0
        while len(full := [r for r in self.runs if r[0] == level]) >= self.fanout:
            merged = reduce(DataFrame.union, [t for _, t in full])
            merged = stored(merged.repartition("key").sortWithinPartitions("key"), "line-run")
            self.runs = [r for r in self.runs if r[0] != level] + [(level + 1, merged)]
            level += 1

    def repeated(self, min_docs: int) -> DataFrame:
        """(key, last) of the keys that at least `min_docs` documents hold."""
        found = self._known()
        if self.repeats:
            again = reduce(DataFrame.union, self.repeats).groupBy("key").agg(F.sum("docs").alias("more"), F.max("last").alias("later"))
            found = found.join(again, "key", "left").select(
                "key", (F.col("docs") + F.coalesce("more", F.lit(0))).alias("docs"), F.greatest("last", "later").alias("last"))
        return found.where(F.col("docs") >= min_docs).select("key", "last")


def _drop(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts, n_lines, n_dropped = [], [], []
        for text, gone in zip(as_bytes(batch.column("text")), batch.column("gone").to_pylist()):
            lines = (text or b"").split(b"\n")
            if gone:
                gone = set(gone)
                kept = [x for x in lines if line_key(x, least) not in gone]
            else:
                kept = lines
            texts.append(b"\n".join(kept).decode())
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(kept))
        batch = batch.drop_columns(["text", "gone"])
        for name, values, kind in (("text", texts, pa.string()), ("n_lines", n_lines, pa.int64()), ("n_dropped", n_dropped, pa.int64())):
            batch = batch.append_column(name, pa.array(values, kind))
        yield batch


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    known = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    return stored(known.mapInArrow(lambda it: _keys(it, min_chars), "key binary, id long"), "line-keys")


def drop_known_lines(docs: DataFrame, runs: LineRuns, min_chars: int = 20, min_docs: int = 3, keys: DataFrame | None = None) -> DataFrame:
    """`docs`, whose lines `runs` holds already, without the repeated ones; see :func:`drop_repeated_lines`."""
    keys = _line_keys(docs, min_chars) if keys is None else keys
    # Stored first, the few repeated lines are a plain side of the join, so a line that very many documents hold can be split.
    gone = keys.join(stored(runs.repeated(min_docs), "repeated-lines"), "key").where("id < last")
    gone = gone.groupBy("id").agg(F.collect_set("key").alias("gone"))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text",
                       F.col("doc_id").cast("long").alias("id"))
    rows = rows.join(gone, "id", "left").select("row", "text", "gone")
    kind = rows.select("row").schema.add("text", "string").add("n_lines", "long").add("n_dropped", "long")
    return rows.mapInArrow(lambda it: _drop(it, min_chars), kind)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4, runs: LineRuns | None = None) -> DataFrame:
    """(row, text, n_lines, n_dropped): `docs` (as the struct `row`) with repeated lines taken out of the text.

    Lines are compared without white space at their ends and with A-Z
    lower-cased.  One of at least `min_chars` code points that at least
    `min_docs` documents hold stays only in the document with the largest
    doc_id.  `runs` holds the lines of earlier deliveries, and those of `docs`
    are added to it in `batches` parts before any is dropped.  To take lines
    that came back out of earlier documents too, pass those to
    :func:`drop_known_lines`.

    A null text is one empty line.  Rows without doc_id neither count nor
    lose lines.  Where every line goes, the text is empty.
    """
    runs, keys = LineRuns() if runs is None else runs, _line_keys(docs, min_chars)
    for part in range(batches):
        runs.add(keys.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == part))
    return drop_known_lines(docs, runs, min_chars, min_docs, keys)

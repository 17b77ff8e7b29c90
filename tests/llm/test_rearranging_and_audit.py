"""Fill-in-middle cuts and the filter audit against plain versions of themselves, odd rows included."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from cabflow.llm import fill_in_middle, filter_audit, queries
from tests.conftest import tables

TOKEN = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plainly_cut(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = sha(f"42:{doc_id}")
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(tokens), "plain", None, None, sha(text), sha(text)
    spm = h4 % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(tokens), "spm" if spm else "psm", len(prefix), len(middle), sha(output), sha(text)


# Made-up texts: blanks of every kind, long characters, marks and near marks.
TEXTS = [None, "", " ", "a", " \n", "é", "é ö　ü x \t", "🙂🙂 🙂\r\n 🙂", "<P> in it", "ends in <", "< S> < M>", "\x0b\x0cx\x0c", "word " * 3000,
         "x" * 9000, "\n\n\n", "a\nb\n\nc", "tail line \x1f\x85", "<<S <<M>"]


def test_cuts_match_plain_cuts(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash") for i in range(20 * len(TEXTS))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    out = fill_in_middle.fill_in_middle(docs)
    restored = out.select("*", fill_in_middle.restore_text(out.output, out.form).alias("back")).collect()
    got = {r.row.doc_id: (r.n_tokens, r.form, r.prefix_chars, r.middle_chars, sha(r.output), sha(r.back)) for r in restored}
    assert got == {i: plainly_cut(i, t) for i, t, _ in rows}
    assert {r.form for r in restored} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rearranged_documents(spark, folder):
    docs = spark.read.parquet(f"{tables(folder)}/documents.parquet").select("doc_id", "text").collect()
    assert Counter(map(tuple, queries.rearranged_documents(spark, tables(folder)).collect())) == Counter(
        (r.doc_id, *plainly_cut(r.doc_id, r.text)) for r in docs)


def test_lines_are_cut_whole():
    texts = [b"one\ntwo\nthree", b"", b"x\n", b"\n\ny"]
    draws = np.array([[1, 2], [5, 7], [1, 3], [2, 3]])
    tokens, one, two, _, _ = fill_in_middle.cut_texts(texts, draws, "line")
    assert tokens.tolist() == [3, 0, 1, 3]
    assert list(zip(one, two)) == [(4, 8), (0, 0), (2, 2), (2, 3)]


def plain_audit(docs: list[tuple], labels: dict) -> set[tuple]:
    first, failed = {}, []
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, part in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": doc_id is not None and first[text] < doc_id}
        failed.append((part or "", {f for f in fails if fails[f]}, *labels.get(doc_id, (None, None))))
    out = set()
    for part in {f[0] for f in failed}:
        own, rows, shapley = [f for f in failed if f[0] == part], [], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                fails = [f for f in own if name in f[1]]
                shapley[name] += len(gone)
                rows.append((part, "".join(order), step, len(left), len(gone), len(fails) - len(gone), sum(f[1] == {name} for f in fails),
                             sum(f[2] == 1 for f in gone), sum(f[3] == 1 for f in gone)))
        out |= {(*r, shapley[r[1][r[2] - 1]]) for r in rows}
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_filter_interactions(spark, folder):
    docs = spark.read.parquet(f"{tables(folder)}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{tables(folder)}/labels.parquet").collect()}
    assert set(map(tuple, queries.filter_interactions(spark, tables(folder)).collect())) == plain_audit(list(map(tuple, docs)), labels)


def test_audit_of_odd_rows(spark):
    rows = [(1, "same", "x"), (2, "same", "y"), (2, "same", None), (3, None, ""), (4, "", None), (None, "same", "x"), (5, "A #b " * 40, "x"),
            (6, " ".join(map(str, range(60))), "x")]
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, source string, failed boolean")
    labels = spark.createDataFrame([(1, 1, None), (2, 0, 1), (5, 1, 0), (5, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    report = filter_audit.audit_filters(docs, labels)
    assert set(map(tuple, report.collect())) == plain_audit(rows, {1: (1, None), 2: (0, 1), 5: (1, 1)})
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_bit_counts():
    words = np.random.default_rng(0).integers(0, 2**32, 1001, dtype=np.uint32)
    for n in (0, 1, 2, 3, 5, 1001):
        assert filter_audit.bit_counts(words[:n]).tolist() == [int((words[:n] >> k & 1).sum()) for k in range(32)]

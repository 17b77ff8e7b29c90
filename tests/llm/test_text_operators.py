"""Text operators against plain versions of themselves, on small rows with odd ones among them."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cabflow.llm import decontaminate, language_id, license_scan, line_dedup, near_dedup, quality, sampling, sentencepiece
from cabflow.llm.queries import piece_model

DOCS = "doc_id long, text string, label string"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def table(spark, texts):
    """Documents numbered from 0; the extra column has a name that operators use inside."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS).withColumnRenamed("label", "id")


@pytest.fixture(scope="module")
def corpus():
    """Made-up prose with near copies, shared lines and passages, empty, null, one-word and very long texts."""
    pick = random.Random(7)
    vocabulary = ["".join(pick.choice("aeioubdfklmnst") for _ in range(pick.randint(1, 7))) for _ in range(400)] + ["Él", "É", "x1"]
    sentence = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    shared = [sentence(12).capitalize() + "." for _ in range(3)]
    texts = ["\n".join(sentence(pick.randint(3, 20)) for _ in range(pick.randint(1, 8))) for _ in range(60)]
    for base in (5, 6):
        for _ in range(12):
            w = texts[base].split(" ")
            for _ in range(pick.randint(0, 3)):
                w[pick.randrange(len(w))] = pick.choice(vocabulary)
            texts.append(" ".join(w))
    texts += [f"{sentence(9)}\n  {pick.choice(shared).upper()}\t\n{pick.choice(shared)}" for _ in range(12)]
    return texts + [None, "", "\n\n", "é", "word", "...", texts[0], texts[0], sentence(20_000), "a\r\nb  c\0d ▁ 漢字"]


def test_near_duplicates_have_the_components_of_all_pairs(spark, corpus):
    found = {r.doc_id: r for r in near_dedup.near_duplicates(table(spark, corpus), block=10).collect()}
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in corpus]
    low = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                    low[i] = low[j] = min(low[i], low[j])
    assert {i: r.class_id for i, r in found.items()} == dict(enumerate(low))
    assert all(r.kept == (r.class_id == i) for i, r in found.items())


def test_near_duplicates_of_an_empty_table_and_without_ids(spark):
    docs = table(spark, ["one two three four five six"] * 2)
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0
    rows = near_dedup.near_duplicates(docs.withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert [(r.class_id, r.kept) for r in rows] == [(None, True)] * 2


def test_signatures_estimate_probability_jaccard():
    import numpy as np

    a, b = {k: 1.0 + k % 3 for k in range(60)}, {k: 2.0 + k % 2 for k in range(20, 80)}
    exact = sum(1 / sum(max(a.get(i, 0) / a[d], b.get(i, 0) / b[d]) for i in a | b) for d in a if d in b)
    element = near_dedup.mix(np.array([*a, *b], np.uint64))
    doc, weight = np.repeat([0, 1], [len(a), len(b)]), np.array([*a.values(), *b.values()])
    one, two = near_dedup.prob_minhash(doc, element, weight, 2, 2000)
    assert abs((one == two).mean() - exact) < 0.04


@pytest.mark.parametrize("block_words", [100_000, 12])
def test_contamination_matches_every_window(spark, corpus, block_words):
    long = next(t for t in corpus if len(words(t)) > 30)
    items = [(1, " ".join(words(long)[3:25])), (2, "word"), (3, None), (4, ""), (5, " ".join(words(corpus[1])[:10])), (6, corpus[2])]
    windows, sizes = defaultdict(set), set()
    for i, t in items:
        w = words(t)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[k : k + n])].add(str(i))
            sizes.add(n)
    rows = decontaminate.find_contamination(table(spark, corpus), spark.createDataFrame(items, "item_id long, text string"),
                                            block_words=block_words).collect()
    assert len(rows) == len(corpus)
    for r in rows:
        w, hit, found = words(corpus[r.doc_id]), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if items_here := windows.get(tuple(w[k : k + n])):
                    found |= items_here
                    hit |= set(range(k, k + n))
        assert (r.n_words, {p for s in r.spans for p in range(s.start, s.end)}, r["items"]) == (len(w), hit, sorted(found))


def test_contaminated_passages_are_cut_out(spark):
    passage = "one two three four five six seven eight nine ten"
    filler = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(1, f"É {filler}; {passage}! End", 9), (2, passage, 9), (3, None, None), (4, filler, 7)],
                                 "doc_id long, text string, n_chars int")
    bench = spark.createDataFrame([(1, passage.upper())], "item_id long, text string")
    rows = {r.doc_id: (r.text, r.n_chars) for r in decontaminate.remove_contamination(docs, bench).collect()}
    text = f"É {filler}; ! End"
    assert rows == {1: (text, len(text)), 3: (None, None), 4: (filler, len(filler))}
    assert decontaminate.remove_contamination(docs, bench.limit(0)).count() == 4


def test_repeated_lines_stay_only_in_the_last_document(spark, corpus):
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate(ASCII_LOWER)
    holders = defaultdict(set)
    for i, t in enumerate(corpus):
        for line in (t or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    rows = line_dedup.drop_repeated_lines(table(spark, corpus)).select("row.*", "text", "n_lines", "n_dropped").collect()
    assert len(rows) == len(corpus) and sum(r.n_dropped for r in rows) > 10
    for r in rows:
        lines = (corpus[r.doc_id] or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == r.doc_id]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_a_second_delivery_meets_the_stored_lines(spark, corpus):
    docs, runs = table(spark, corpus), line_dedup.LineRuns()
    whole = {r.row.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    first, second = docs.where("doc_id % 3 = 0"), docs.where("doc_id % 3 > 0")
    line_dedup.drop_repeated_lines(first, batches=1, runs=runs)
    later = line_dedup.drop_repeated_lines(second, batches=2, runs=runs).collect()
    assert {r.row.doc_id: r for r in later + line_dedup.drop_known_lines(first, runs).collect()} == whole
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0
    held = [r.key for _, run in runs.runs for r in run.collect()]
    assert len(held) == len(set(held))


def test_line_runs_merge_by_levels(spark):
    runs = line_dedup.LineRuns(fanout=2)
    for batch in range(5):
        keys = [(bytes([k]), 10 * batch + k) for k in range(batch, batch + 3)]
        runs.add(spark.createDataFrame(keys, "key binary, id long"))
    assert [level for level, _ in runs.runs] == [2, 0]
    assert {(r.key[0], r["last"]) for r in runs.repeated(3).collect()} == {(2, 22), (3, 33), (4, 44)}


def test_encoding_is_exact_and_its_next_best_decode_to_the_same_text(spark, corpus):
    model = sentencepiece.PieceModel.load(piece_model())
    for r in sentencepiece.encode_texts(table(spark, corpus), piece_model()).collect():
        text = corpus[r.row.doc_id] or ""
        assert r.exact and model.decode(r.ids) == text
        assert [n.score for n in r.next_best] == sorted((n.score for n in r.next_best), reverse=True)
        for n in r.next_best:
            ids, at = [], 0
            for c in n.changes:
                ids, at = ids + r.ids[at : c.start] + c.ids, c.end
            assert ids + r.ids[at:] != r.ids and model.decode(ids + r.ids[at:]) == text
    encoded = sentencepiece.encode_texts(table(spark, corpus[-9:]), piece_model()).select("row.doc_id", "ids")
    assert {r.row.doc_id: r.text for r in sentencepiece.decode_ids(encoded, piece_model()).collect()} == {
        i: t or "" for i, t in enumerate(corpus[-9:])}


def test_the_pipeline_keeps_the_next_best_segmentations(spark):
    docs = table(spark, ["Several ways lead through a sentence like this one."])
    assert len(corpus_pipeline.encode_pieces(spark, docs, "").first().next_best) == 3


def test_the_n_best_are_the_best_of_all_segmentations():
    model = sentencepiece.PieceModel.load(piece_model())

    def every(text):
        if not text:
            yield 0.0
        for k in range(1, len(text) + 1):
            score = model.scores.get(text[:k], model.unknown if k == 1 else None)
            if score is not None:
                yield from (score + rest for rest in every(text[k:]))

    for text in ("the inner", "nation  to", "a\nbé漢", "tttt", "x"):
        _, score, more = next(model.encode([text], 5))
        assert [score] + [m["score"] for m in more] == pytest.approx(sorted(every(" " + text), reverse=True)[:5])


def test_languages_are_told_apart_and_strangers_rejected(spark):
    pick = random.Random(3)
    speak = lambda sounds, n: " ".join("".join(pick.choice(sounds) for _ in range(pick.randint(1, 3))) for _ in range(n))
    sounds = {"aa": ["ka", "lo", "mi", "the"], "bb": ["schu", "en", "ßer", "lo"]}  # two made-up languages
    known = [(speak(s, 40), name) for name, s in sounds.items() for _ in range(60)] + [(None, "aa"), ("Ω", None), ("12", "cc")]
    models = language_id.fit_languages(spark.createDataFrame(known, "text string, lang string"))
    assert sorted(models) == ["aa", "bb"]
    texts = [speak(sounds["aa"], 8), speak(sounds["bb"], 8).upper(), "жщюя фыъэ " * 9, "", None, "12 + 3"]
    rows = {r.row.doc_id: r for r in language_id.identify_languages(table(spark, texts), models).collect()}
    assert [rows[i].lang_pred for i in (0, 1, 3, 4, 5)] == ["aa", "bb", "und", "und", "und"]
    assert [rows[i].accepted for i in range(6)] == [True, True, False, False, False, False]
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert language_id.fit_languages(spark.createDataFrame([], "text string, lang string")) == {}
    assert {r.lang_pred for r in language_id.identify_languages(table(spark, texts), {}).collect()} == {"und"}


def test_character_probabilities_sum_to_one():
    import numpy as np

    model = language_id.fit_language(Counter({"abc": 3, "abd": 2, "bca": 1, "cab": 1}))
    # After "ab" come a, b, c, d, the end mark, or a character never seen.
    places = language_id.Places(["aba", "abb", "abc", "abd", "ab", "abz"])
    each = np.split(np.arange(len(places.grams[0])), places.starts[1:])
    third = [e[2] for e in each]
    single = language_id.Places.__new__(language_id.Places)
    single.grams, single.contexts, single.starts = [g[third] for g in places.grams], [c[third] for c in places.contexts], np.arange(6)
    assert np.exp(-model.word_costs(single)).sum() == pytest.approx(1.0)


def test_quality_is_learned_from_words_and_marks(spark, corpus):
    good = [t for t in corpus if t and len(words(t)) > 5][:50]
    bad = [re.sub(r"\s+", " | ", t) for t in good]
    rows = [(t, q) for q, part in ((1, good), (0, bad)) for t in part]
    taught = spark.createDataFrame([(i, *r) for i, r in enumerate(rows[::2] + [(None, 1), ("x", None)])], "doc_id long, text string, quality int")
    weights = quality.fit_quality(taught, taught)
    scored = quality.score_quality(table(spark, [t for t, _ in rows[1::2]] + [None, ""]), weights).collect()
    score = {r.row.doc_id: r.score for r in scored}
    assert sum((score[i] >= 0.5) == bool(q) for i, (_, q) in enumerate(rows[1::2])) >= 48
    assert score[50] == score[51] and all(0 <= s <= 1 for s in score.values())
    none = quality.fit_quality(taught.limit(0), taught.limit(0))
    assert quality.score_quality(table(spark, ["a"]), none).first().score == 0.5


def test_notices_are_found_with_small_changes(spark):
    notice = license_scan.NOTICES["GPL-3.0 header"]
    changed = notice.replace("and/or modify", "and modify").replace("GNU ", "").replace("free software", "truly free software")
    texts = [f"É intro.\n{notice}\nmore", f"x {changed}", "free software is nice", None, "", "Released under the mit license, " * 2]
    rows = license_scan.scan_licenses(table(spark, texts)).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in rows] == [(0, "GPL-3.0 header"), (1, "GPL-3.0 header"), (5, "MIT notice"), (5, "MIT notice")]
    assert rows[0].coverage == 1 and notice.startswith(rows[0].matched_text) and 0.9 < rows[1].coverage < 1
    assert all(texts[r.doc_id][r.start : r.end] == r.matched_text for r in rows)
    empty = spark.createDataFrame([("a", ""), ("b", None)], "license string, text string")
    assert license_scan.scan_licenses(table(spark, texts), empty).count() == 0


def test_one_word_tells_licence_variants_apart(spark):
    texts = ["Licensed under CC BY 4.0.", "This work is licensed under the GNU General Public License, version 2.",
             "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
             license_scan.NOTICES["Apache-2.0 header"]]
    found = [(r.doc_id, r.license) for r in license_scan.scan_licenses(table(spark, texts)).collect()]
    assert not {(0, "CC-BY-NC-4.0 notice"), (1, "GPL-3.0 notice"), (2, "CC-BY-4.0 notice")} & set(found)
    assert [name for i, name in found if i == 3] == ["Apache-2.0 header"]
    variants = spark.createDataFrame([("long", "a b c d e f g h"), ("short", "b c d e f")], "license string, text string")
    for rows in (1, 2000):  # templates in several blocks and in one
        found = license_scan.scan_licenses(table(spark, ["x a b c d e f g h", "x b c d e f"]), variants, block_rows=rows).collect()
        assert sorted((r.doc_id, r.license) for r in found) == [(0, "long"), (1, "short")]


def test_denied_joined_and_bare_licence_names(spark):
    expected = {
        "This work is not in the public domain.": [], "It is not licensed under the MIT License.": [], "This isn't licensed under the MIT License.": [],
        "This work is no longer in the public domain.": [], "The artistic license to exaggerate": [], "Apache helicopters need no license": [],
        "Dual-licensed under the MIT License and the Apache License, Version 2.0": ["MIT notice", "Apache-2.0 notice"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT tag", "Apache-2.0 tag"],
        "// SPDX-License-Identifier: (GPL-2.0-only OR BSD-2-Clause OR MIT)": ["GPL-2.0 tag", "BSD-2-Clause tag", "MIT tag"],
        "Licensed under MIT or Apache-2.0.": ["MIT notice", "Apache-2.0 notice"],
        "Take it or not.\nReleased under the MIT License.": ["MIT notice"], "whether or not\nReleased under the MIT License.": ["MIT notice"],
        "MIT License": ["MIT notice"], "x\n# The MIT License (MIT)\ny": ["MIT notice"], "a b\n\nLicense: GPLv3\n": ["GPL-3.0 notice"],
        "License: MIT OR Apache-2.0": ["MIT notice", "Apache-2.0 notice"], "I read the MIT License yesterday.": [], "License\nlicense\n": [],
        "word " * 60 + "MIT License": [], "MIT License" + " word" * 60: [],
    }
    rows = license_scan.scan_licenses(table(spark, list(expected))).orderBy("doc_id", "start").collect()
    found = {text: [r.license for r in rows if r.doc_id == i] for i, text in enumerate(expected)}
    assert found == expected
    assert all(list(expected)[r.doc_id][r.start : r.end] == r.matched_text for r in rows)


def test_common_licences_and_their_texts_are_known(spark):
    expected = {
        "All rights reserved.": "All rights reserved", "Released under the BSD License.": "BSD notice",
        "Licensed under the 3-Clause BSD License": "BSD-3-Clause notice", "Released under the ISC License": "ISC notice",
        "Distributed under the Mozilla Public License 2.0": "MPL-2.0 notice", "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0 notice",
        "under the terms of the GNU Lesser General Public License, version 2.1": "LGPL-2.1 notice",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0 notice",
        "Licensed under CC0 1.0": "CC0-1.0 notice", "SPDX-License-Identifier: MPL-2.0": "MPL-2.0 tag",
    }
    whole = dict(license_scan.common_templates())
    expected |= {f"Intro.\n{whole[name]}": name for name in ("Apache-2.0 text", "GPL-2.0 text", "GPL-3.0 text", "BSD-2-Clause text")}
    rows = license_scan.scan_licenses(table(spark, list(expected))).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in rows] == list(enumerate(expected.values()))


def test_copies_without_a_line_repeated_inside_are_near_duplicates(spark):
    pick = random.Random(3)
    made_up = lambda n: " ".join(f"w{pick.randrange(10**6)}" for _ in range(n))
    texts = []
    for _ in range(60):
        body, line = made_up(200), made_up(30)
        texts += [body, "\n".join([body] + [line] * 10)]
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    assert classes == {i: i - i % 2 for i in range(len(texts))}


def test_texts_that_share_a_passage_do_not_hide_near_copies(spark):
    pick = random.Random(5)
    made_up = lambda n: " ".join(f"w{pick.randrange(10**6)}" for _ in range(n))
    passage = made_up(20)
    texts = [f"{passage} {made_up(12)}" for _ in range(1800)]
    texts += [t.rsplit(" ", 1)[0] + " changed" for t in texts[:200]]
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    assert classes == {i: i if i < 1800 else i - 1800 for i in range(2000)}


def test_documents_are_drawn_before_their_texts(spark):
    docs = spark.createDataFrame([(i, f"copied {i % 2}" if i < 2000 else None, i % 4 == 0) for i in range(4000)], "doc_id long, text string, good boolean")
    drawn = Counter(r.good for r in sampling.labelled_texts(docs, docs, "good", 300).collect())
    assert drawn[True] == pytest.approx(300, abs=70) and drawn[False] == pytest.approx(300, abs=70)
    assert sampling.labelled_texts(docs, docs, "good", 3000).count() == 4000


@pytest.mark.parametrize("run", ["-" * 5000, "#" * 5000, " " * 5000, "a" * 5000, "🙂" * 2000])
def test_long_runs_of_a_character_are_encoded(spark, run):
    rows = sentencepiece.encode_texts(table(spark, [f"x {run} y"]), piece_model()).collect()
    model = sentencepiece.PieceModel.load(piece_model())
    assert rows[0].exact and model.decode(rows[0].ids) == f"x {run} y" and rows[0].next_best


def test_samples_take_their_share_of_a_text_with_many_copies(spark):
    texts = [f"copied {i % 4}" for i in range(1200)] + [f"single {i}" for i in range(1200)]
    rows = spark.createDataFrame([(t, 1) for t in texts] + [("rare", 0)] * 3, "text string, quality int")
    drawn = Counter((r.text, r.quality) for r in sampling.labelled_sample(rows, "quality", 240).collect())
    assert all(30 <= drawn[f"copied {i}", 1] <= 31 for i in range(4)) and drawn["rare", 0] == 3
    assert 200 <= sum(drawn.values()) <= 290

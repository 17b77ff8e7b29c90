"""Chat formatting, vector links and web archives against plain versions of themselves."""

from __future__ import annotations

import json
import math
import tempfile

import numpy as np
import pytest

from cabflow.llm import embedding_dedup, warc
from cabflow.llm.components import components


@pytest.mark.parametrize("cell_rows", [4000, 20])
def test_vector_links_match_all_pairs(spark, cell_rows):
    pick = np.random.default_rng(1)
    base = pick.normal(size=(90, 8))
    near = [base[i % 6] + pick.normal(size=8) * 0.07 for i in range(150)]
    vectors = [[float(x) for x in v] for v in [*base, *near, base[3], base[3]]] + [None, [], [0.0] * 8, [math.nan] * 8, [None] * 8, [1e-30] * 8]
    rows = [(i, v, i % 2 if i % 17 else None) for i, v in enumerate(vectors)]
    out = embedding_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"),
                                          cell_rows=cell_rows, block=30).collect()
    good = [i for i, v, label in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    unit = {i: np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in good}
    links = {i: {j for j in good if j != i and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.98} for i in good}
    low = list(range(len(rows)))
    for _ in range(30):
        for i in good:
            low[i] = min([low[i], *(low[j] for j in links[i])])
    assert sum(map(len, links.values())) > 500
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in out} == {i: (len(links.get(i, ())), low[i], low[i] == i) for i, _, _ in rows}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}


def test_archives_round_trip_and_single_records(spark):
    # Made-up pages; the last html is a control test for headers.
    pages = [(5, "http://a/\r\nX: y", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "u", None), (8, "u", ""), (None, "n", "<p>é</p>"),
             (1, "b", "x" * 300_000), (2, "c", "WARC/1.1\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(table, tempfile.mkdtemp(prefix="archives-"), frame_bytes=1000)
    rows = warc.read_archives(index).collect()
    by_id = {r.page_id: r for r in rows}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        r = by_id[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert bytes(r.payload) == (b"" if r.record_type == "revisit" else payload)
    assert {i: r.refers_to for i, r in by_id.items() if r.record_type == "revisit"} == {5: 3, 9: 8}
    one = warc.fetch_records(index.where("page_id = 1")).collect()
    assert len(one) == 1 and bytes(one[0].payload) == b"x" * 300_000
    assert warc.read_archives(warc.write_archives(table.limit(0), tempfile.mkdtemp(prefix="archives-"))).count() == 0

"""Vector links and exact search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from seismolake.llm import vector_links, vector_search

from .rows import components

ROWS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 16))
    near = base[:60] + rng.normal(size=(60, 16)) * 0.08
    vectors = np.concatenate([base, near, near[:10], base[:1] + rng.normal(size=(80, 16)) * 0.05]).astype(np.float32)
    out = [(i, v.tolist(), int(i % 150 % 3)) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    return [*out, *[(900 + i, v, 1) for i, v in enumerate(odd)], (990, out[0][1], None), (991, [1.0, 2.0], 1), (992, [1.0, 2.0], 1)]


def test_links(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_links, "SLICE_ROWS", 20)  # so that crowded cells are cut
    good = [(i, np.array(v, float), label) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = [
        (a, b) for a, x, k in good for b, y, m in good
        if a < b and k == m and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93
    ]
    expected = components([r[0] for r in rows], links)
    found = {r.vec_id: r for r in vector_links.link_vectors(spark.createDataFrame(rows, ROWS), recall=0.99999).collect()}
    assert len(links) > 500
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {
        i: (sum(i in pair for pair in links), expected[i], expected[i] == i) for i in expected
    }


def test_lists_meet_the_recall():
    rng = np.random.default_rng(6)
    lists = vector_links.calibrate(100_000, 0.93, 0.95)
    a = rng.normal(size=(3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = rng.normal(size=a.shape)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    (cells, at), (others, there) = lists.places(a), lists.places(b)
    meets = (cells == others) & (np.abs(at - there) <= lists.reach)
    assert (meets.sum(1) >= lists.needed).mean() >= 0.9


def test_top_k(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 8)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 4)
    rng = np.random.default_rng(8)
    vectors = np.concatenate([rng.integers(-4, 5, (300, 6)), np.ones((20, 6), int)])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, []), (902, [2**40, 1])], "vec_id long, vector array<long>")
    found = vector_search.top_k(table, table.where("vec_id % 9 = 0"), k=5).collect()
    expected = set()
    for q in range(0, 320, 9):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(320), -scores)) if i != q][:5]
        expected |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in found} == expected
    assert vector_search.top_k(table.where("false"), table).isEmpty()


def test_no_vectors(spark):
    assert vector_links.link_vectors(spark.createDataFrame([], ROWS)).isEmpty()

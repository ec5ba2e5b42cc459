"""Ranked term search against a plain reading of its formula."""

from __future__ import annotations

import math
import re
from collections import Counter

from seismolake.llm import term_scan

from .rows import DOCS, documents, lower

ITEMS = "item_id long, text string, doc_id string"


def plain_ranking(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    held = [(doc[0], Counter(terms(doc[1]))) for doc in docs]
    held = [(i, c) for i, c in held if c]
    n, total = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    wanted: dict = {}
    for item_id, text, _ in items:
        wanted.setdefault(item_id, []).extend(terms(text))
    out = set()
    for item_id, query in wanted.items():
        scores = []
        for doc_id, c in held:
            m = 25 + 75 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in query)
            if score > 0 and doc_id is not None and item_id is not None:
                scores.append((-score, doc_id))
        out |= {(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])}
    return out


def test_ranking_equals_the_formula(spark, monkeypatch):
    docs = [*documents(), *documents()[:3], (None, documents()[0][1], "en"), (500, "don't DON'T É-é", "en")]
    texts = {row[0]: row[1] for row in docs}
    items = [(1, texts[1][:200], "a"), (2, texts[205], "b"), (3, "one ONE two", None), (3, "again", None), (4, None, None), (5, "... !", None),
             (6, "É é don t T", None), (7, "unheard", None), (None, "one", None)]
    expected = plain_ranking(docs, items, 4)
    assert len(expected) > 12
    found = lambda: {tuple(r) for r in term_scan.rank_documents(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS), k=4).collect()}
    assert found() == expected
    monkeypatch.setattr(term_scan, "BLOCK_ITEMS", 2)  # several passes
    monkeypatch.setattr(term_scan, "MOST_SCORES", 6)
    assert found() == expected


def test_nothing_to_rank(spark):
    docs, items = spark.createDataFrame([(1, "a", "en")], DOCS), spark.createDataFrame([(1, "a", "x")], ITEMS)
    assert term_scan.rank_documents(docs.where("false"), items).isEmpty()
    assert term_scan.rank_documents(docs, items.where("false")).isEmpty()

"""Stages of the corpus pipeline on small made-up texts."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from seismolake.llm import queries, toxicity

from .rows import DOCS, words


def test_one_row_of_each_repeated_document_stays(spark, tmp_path):
    rng = random.Random(5)
    twice, unnamed, mixed, alone = (" ".join(words(rng, 80)) for _ in range(4))
    # Made-up deliveries: rows that repeat an id, have none, or share a text under several ids.
    rows = [(7, twice, "en"), (7, twice, "en"), (None, unnamed, "en"), (None, unnamed, "de"), (None, mixed, "en"), (9, mixed, "en"), (8, mixed, "en"), (7, alone, "en"), (None, None, "en"), (None, None, "en")]
    docs = spark.createDataFrame(rows, DOCS)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeats):
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns[:3] == ["doc_id", "text", "lang"]
    left = [(r.doc_id, r.text) for r in docs.collect()]
    expected = [(7, twice), (None, unnamed), (8, mixed), (7, alone), (None, None), (None, None)]
    assert sorted(left, key=str) == sorted(expected, key=str)


def test_documents_that_count_as_toxic_go(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(1, "some words", "en")], DOCS)
    for chance, left in ((0.25, 1), (0.4, 0)):
        model = toxicity.ToxicityModel(np.zeros(1 << toxicity.BUCKET_BITS, np.float32), float(np.log(chance / (1 - chance))))
        monkeypatch.setattr(queries, "toxicity_model", lambda *_, model=model: model)
        assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == left


def test_columns_of_any_name_pass_through(spark, tmp_path, monkeypatch):
    model = toxicity.ToxicityModel(np.zeros(1 << toxicity.BUCKET_BITS, np.float32), -3.0)
    monkeypatch.setattr(queries, "toxicity_model", lambda *_: model)
    rng = random.Random(8)
    shared, names = " ".join(words(rng, 60)), ["row_number", "removal_key", "text_id", "n_words", "n_removed", "document", "toxicity", "n_chars"]
    # Made-up documents: a pair of copies, and two that share a passage.
    texts = [" ".join(words(rng, 70))] * 2 + [f"{' '.join(words(rng, 50))} {shared}" for _ in range(2)]
    rows = [(i, text, *[10 * i + n for n in range(7)], len(text)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} long" for n in names))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", *names]
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == {0, 2, 3} and left[0].text == texts[0]
    assert all(tuple(r)[2:9] == rows[i][2:9] and r.n_chars == len(r.text) for i, r in left.items())
    assert all(len(left[i].text.split()) == 50 for i in (2, 3))
    empty = corpus_pipeline.cut_repeats(spark, corpus_pipeline.drop_near_duplicates(spark, docs.where("false"), ""), "")
    assert empty.isEmpty() and corpus_pipeline.pack(spark, empty, "").isEmpty()

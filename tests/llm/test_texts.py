"""Tokenizing, packing, repeats and similarity joins against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from seismolake.llm import bpe_roundtrip, ngram_join, packing, repeats, textarrays, token_cache
from seismolake.operators.components import stored

from .rows import DOCS, WORD, components, documents, lower, words

ODD_TEXTS = ["'s", "x's y'll don't 're", "aaaa" * 50, "a  b \n\n c ", "<|endoftext|> x", "中文 ǅ İ × é", "tab\tand\x85next", "12 345.6", "_under_score_", "!!'s"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return {i: t or "" for i, t, _ in documents()}


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_codes_equal_the_library(spark, docs, texts):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    more = spark.createDataFrame([(1000 + i, t, None) for i, t in enumerate(ODD_TEXTS)], DOCS)
    texts = texts | {1000 + i: t for i, t in enumerate(ODD_TEXTS)}
    rows = bpe_roundtrip.encode_texts(docs.unionAll(more), path).collect()
    digests = {r.doc_id: r for r in bpe_roundtrip.code_digests(docs.unionAll(more), path).collect()}
    assert len(rows) == len(texts) == len(digests)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert digests[row.doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_token_counts_use_and_extend_the_cache(spark, docs, texts, tmp_path):
    path, cache = vocabulary("byte_bpe_50k.json"), str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    some = docs.where("doc_id < 200")
    token_cache.token_counts(some, path, cache).collect()
    assert spark.read.parquet(cache).count() == some.select("text").distinct().count()
    rows = token_cache.token_counts(docs, path, cache, limit=100).collect()
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == len(set(texts.values()))
    assert len(rows) == len(texts)
    for row in rows:
        n = len(library.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(texts[row.doc_id].encode()), n, n > 100)


def test_packing_places_every_token_once(docs, texts):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, window=512).collect()
    sequences: dict = {}
    for doc_id, text in texts.items():
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert [r.start for r in pieces] == [sum(r.length for r in pieces[:i]) for i in range(len(pieces))]
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    padding = 0
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        size = sum(n for _, n in pieces)
        assert size <= 512
        padding += 0 if size.bit_count() == 1 else 512 - size
    assert padding < 0.1 * sum(r.length for r in rows)  # no sentence ends here


def test_chosen_cuts_cost_least():
    rng = np.random.default_rng(5)
    for _ in range(20):
        ends = np.cumsum(rng.integers(1, 9, 12))
        costs = rng.choice([0, 4], 12)

        def plan_cost(cuts, ends=ends, costs=costs):
            sizes = np.diff([0, *cuts])
            padding = sum(0 if int(s).bit_count() == 1 else 16 - s for s in sizes)
            return padding + sum(costs[np.searchsorted(ends, c)] + packing.SEQUENCE_COST for c in cuts)

        plans = [[e for k, e in enumerate(ends[:-1]) if mask >> k & 1] + [ends[-1]] for mask in range(2**11)]
        best = min(plan_cost(p) for p in plans if max(np.diff([0, *p])) <= 16)
        assert plan_cost(packing.choose_cuts(ends, costs, 16)) == best


@pytest.mark.parametrize("width", [35, 10])
def test_repeats_go_and_the_rest_stays(docs, texts, width):
    seen = Counter()
    for text in texts.values():
        w = WORD.findall(text)
        seen.update(tuple(w[k : k + width]) for k in range(len(w) - width + 1))
    rows = repeats.remove_repeats(docs, width).collect()
    assert len(rows) == len(texts)
    for row in rows:
        w = WORD.findall(texts[row.doc_id])
        gone = [False] * len(w)
        for k in range(len(w) - width + 1):
            if seen[tuple(w[k : k + width])] > 1:
                gone[k : k + width] = [True] * width
        assert WORD.findall(row.text or "") == [x for x, g in zip(w, gone, strict=True) if not g]
        assert (row.n_words, row.n_removed) == (len(w), sum(gone))
        if not any(gone):
            assert (row.text or "") == texts[row.doc_id]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_similar_groups(docs, texts, width, percent, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 500)  # so that clusters are cut
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(lower(text))
        sets[i] = {tuple(w[k : k + width]) for k in range(max(len(w) - width + 1, 1))} if w else set()
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    expected = components(list(sets), links)
    rows = ngram_join.similar_groups(docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), expected[i]) for i, s in sets.items()}


def test_common_passages_connect_no_texts(spark, monkeypatch):
    rng = random.Random(4)
    preface, tables = words(rng, 20), {}
    monkeypatch.setattr(ngram_join, "stored", lambda table, name: tables.setdefault(name, stored(table, name)))
    texts = [[*preface, *words(rng, 100)] for _ in range(30)]
    texts += [[*text, "end"] for text in texts[:10]]  # near copies of ten texts
    docs = spark.createDataFrame([(i, " ".join(text), "en") for i, text in enumerate(texts)], DOCS)
    rows = ngram_join.similar_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i % 30 for i in range(40)}
    assert tables["compared-sets"].count() == 20
    assert tables["clustered-sets"].select("cluster").distinct().count() == 10


def test_a_scan_keeps_no_memory(tmp_path):
    """Each batch takes 16 MB; a process that is done with them is as small as before."""
    def resident() -> int:
        return int(re.search(r"RssAnon:\s+(\d+) kB", Path("/proc/self/status").read_text())[1])

    names = ["prefix", "rest", "text_id", "start", "length"]
    batches = [pa.RecordBatch.from_arrays([pa.array(np.arange(i, i + 400_000))] * 4 + [pa.array(np.zeros(400_000, np.int64))], names) for i in (0, 400_000, 800_000)]
    with pa.OSFile(str(tmp_path / "passages"), "wb") as file, pa.ipc.new_stream(file, batches[0].schema) as stream:
        for batch in batches:
            stream.write_batch(batch)
    del batch, batches
    textarrays._release_memory()
    before = resident()
    with pa.OSFile(str(tmp_path / "passages")) as file:
        assert sum(b.num_rows for b in repeats._equal_neighbours(5)(pa.ipc.open_stream(file))) == 0
    assert resident() < before + 12_000


def test_empty_tables(spark, docs, tmp_path):
    none = docs.where("false")
    path = vocabulary("word_bpe_49k.json")
    assert bpe_roundtrip.code_digests(none, path).isEmpty()
    assert token_cache.token_counts(none, path, str(tmp_path / "cache")).isEmpty()
    assert packing.pack_documents(none, path).isEmpty()
    assert repeats.remove_repeats(none).isEmpty()
    assert ngram_join.similar_groups(none).isEmpty()

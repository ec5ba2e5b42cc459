"""The ready jobs over small made-up tables, from Parquet to their digest columns."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from seismolake.llm import queries

from .rows import WORD, components, documents, lower


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Tables with columns that the jobs don't need, some named like those that they make."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, text, lang, "web", 1, "x") for i, text, lang in documents()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, length int, text_id string").write.parquet(f"{folder}/documents.parquet")
    labels = [(d[0], n % 2, int(n % 3 == 0)) for n, d in enumerate(docs)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 12))
    vectors = np.concatenate([base, base[:40] + rng.normal(size=(40, 12)) * 0.06, base[:5]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 150 % 2, 0) for i, v in enumerate(vectors)] + [(1000, None, 1, 0), (1050, [math.nan] * 12, 1, 0), (1100, vectors[0].tolist(), None, 0)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, component_id int").write.parquet(f"{folder}/embeddings.parquet")
    return folder


TEXTS = {i: text or "" for i, text, _ in documents()}


def test_tokens(spark, root):
    plain = Tokenizer.from_file(queries.vocabulary("byte_bpe_50k.json"))
    counts = {i: len(plain.encode(t, add_special_tokens=False).ids) for i, t in TEXTS.items()}
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in queries.token_counts(spark, root).collect()}
    assert found == {i: (len(TEXTS[i].encode()), n, n > 512) for i, n in counts.items()}


def test_encoding_and_packing(spark, root):
    coder = Tokenizer.from_file(queries.vocabulary("word_bpe_49k.json"))
    coder.no_truncation()
    coder.no_padding()
    ids = {i: coder.encode(t, add_special_tokens=False).ids for i, t in TEXTS.items()}
    packed = lambda x: np.array(x, "<u4").tobytes()
    digest = lambda b: hashlib.sha256(b).hexdigest()
    found = {r.doc_id: tuple(r)[1:4] for r in queries.encoded_documents(spark, root).collect()}
    assert found == {i: (len(x), digest(packed(x)), digest(coder.decode(x, skip_special_tokens=False).encode())) for i, x in ids.items()}

    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, root).collect():
        assert r.doc_tokens == len(ids[r.doc_id]) + 1
        assert r.ids_crc32 == zlib.crc32(packed([*ids[r.doc_id], 2][r.start : r.start + r.length]))
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r["offset"], r.length))
    for parts, whole in [*((pieces[i], len(x) + 1) for i, x in ids.items()), *((s, None) for s in sequences.values())]:
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [0, *ends[:-1]] == [start for start, _ in sorted(parts)]
        assert ends[-1] == whole if whole else ends[-1] <= 4096


def test_vectors(spark, root):
    rows = {r.vec_id: (np.array(r.embedding, float), r.label) for r in spark.read.parquet(f"{root}/embeddings.parquet").where("embedding is not null and not isnan(embedding[0])").collect()}
    steps = {i: np.floor(v * 256).astype(int) for i, (v, _) in rows.items()}
    expected = set()
    for q in (i for i in steps if i % 50 == 0):
        best = sorted((-int(v @ steps[q]), i) for i, v in steps.items() if i != q)[:5]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert {tuple(r)[:4] for r in queries.nearest_vectors(spark, root).collect()} == expected

    cosine = lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b))
    links = [(a, b) for a, (x, k) in rows.items() for b, (y, m) in rows.items() if a < b and k is not None and k == m and cosine(x, y) >= 0.93]
    groups = components([*rows, 1000, 1050], links)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in queries.near_duplicate_vectors(spark, root).collect()}
    assert len(links) > 30 and found == {i: (sum(i in pair for pair in links), g, g == i) for i, g in groups.items()}


def test_similar_documents_and_repeated_passages(spark, root):
    sets = {i: {tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))} if w else set() for i, t in TEXTS.items() for w in [WORD.findall(lower(t))]}
    links = [(a, b) for a, x in sets.items() for b, y in sets.items() if a < b and x and 100 * len(x & y) >= 90 * len(x | y)]
    groups = components(list(sets), links)
    assert {r.doc_id: tuple(r)[1:3] for r in queries.similar_documents(spark, root).collect()} == {i: (len(x), groups[i]) for i, x in sets.items()}

    words = {i: WORD.findall(t) for i, t in TEXTS.items()}
    windows = lambda w: (tuple(w[j : j + 35]) for j in range(len(w) - 34))
    times = Counter(x for w in words.values() for x in windows(w))
    expected = {}
    for i, w in words.items():
        gone = {j + k for j, x in enumerate(windows(w)) if times[x] > 1 for k in range(35)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        expected[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:4] for r in queries.repeated_passages(spark, root).collect()} == expected


def test_held_out_documents(spark, root):
    part = lambda i, n: zlib.crc32(str(i).encode()) % n
    for r in queries.toxicity_scores(spark, root).collect():
        assert r.held_out == (part(r.doc_id, 4) == 2) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    tokens = {i: [*WORD.findall(lower(t)), None] for i, t in TEXTS.items()}
    known = Counter(t for i, ts in tokens.items() if part(i, 7) != 2 for t in ts)
    base = lambda t: math.log10((known[t] + 1) / (known.total() + len(known) + 1))
    found = {r.doc_id: r for r in queries.language_model_scores(spark, root).collect()}
    assert set(found) == set(tokens)
    for i, r in found.items():
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (part(i, 7) == 2, len(tokens[i]), sum(t in known for t in tokens[i]), known.total())
        assert r.base_score == pytest.approx(sum(map(base, tokens[i]))) and r.score < 0

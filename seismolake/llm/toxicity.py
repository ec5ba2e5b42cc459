"""Toxicity scores from character n-gram embeddings averaged into a linear softmax.

A text is the average of the embeddings of its character n-grams, taken within words and
their edges, so a misspelt or newly joined word still shares most n-grams with the words the
model was trained on. Embeddings and softmax weights are trained together in numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .textarrays import SMALL_CHUNK_BYTES, SPACE, frees_memory, lower_ascii, text_chunks, utf8

SIZES = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 8

#: Texts that score this or more count as toxic.
TOXIC = 0.3

#: Toxic words are a few in a hundred, so an average moves little; this makes it count.
SHARPNESS = 100.0

#: N-grams without weight that every text has besides its own, so that a few words alone
#: decide nothing.
NEUTRAL = 1000


def _ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the bucket of the n-gram that starts at each place of the texts,
    and the places (with one blank around each text) where such an n-gram stands. Yields the
    text bounds first."""
    data, offsets = utf8(texts)
    data = np.insert(np.where(SPACE[data], np.uint8(32), lower_ascii(data)), offsets, 32)
    yield offsets + np.arange(len(offsets)), data
    blank = np.r_[0, np.cumsum(data == 32, dtype=np.int32)]
    rolling = data.astype(np.uint32)
    for size in range(2, max(SIZES) + 1):
        if len(data) < size:
            return
        rolling = rolling[:-1] * np.uint32(0x01000193) + data[size - 1 :]
        if size in SIZES:
            n = len(rolling)
            inner = blank[size - 1 : size - 1 + n] == blank[1 : n + 1]  # no blank but at an edge
            at = np.flatnonzero(inner)
            mixed = (rolling[at] + np.uint32(size)) * np.uint32(0x9E3779B1)
            yield at, mixed >> np.uint32(32 - BUCKET_BITS)


@dataclass
class ToxicityModel:
    """What each n-gram bucket adds to the log-odds of label 1, and the log-odds of an empty text."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; a null text is empty."""
        grams = _ngrams(texts)
        bounds, _ = next(grams)
        total, count = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
        for at, buckets in grams:
            own = np.searchsorted(at, bounds)
            sums = np.r_[0.0, np.cumsum(self.weights[buckets], dtype=np.float64)]
            total += sums[own[1:]] - sums[own[:-1]]
            count += np.diff(own)
        odds = self.bias + SHARPNESS * total / (count + NEUTRAL)
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


@frees_memory
def _bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as its distinct n-gram buckets with their shares of all its n-grams."""
    for chunk in text_chunks(batches, size=SMALL_CHUNK_BYTES):
        grams = _ngrams(chunk.column("text"))
        bounds, _ = next(grams)
        found = [(np.searchsorted(at, bounds), buckets) for at, buckets in grams]
        bags = []
        for i in range(len(chunk)):
            own = np.concatenate([b[o[i] : o[i + 1]] for o, b in found]) if found else np.empty(0, np.uint32)
            buckets, times = np.unique(own, return_counts=True)
            bags.append((buckets.astype(np.int32), (times / (len(own) + NEUTRAL)).astype(np.float32)))
        yield pa.RecordBatch.from_arrays(
            [chunk.column("label"), pa.array([b for b, _ in bags], pa.list_(pa.int32())), pa.array([s for _, s in bags], pa.list_(pa.float32()))],
            ["label", "buckets", "shares"],
        )


def fit(label: np.ndarray, weight: np.ndarray, doc: np.ndarray, gram: np.ndarray, share: np.ndarray,
        least: int = 3, decay: float = 1e-4, rounds: int = 100, rate: float = 0.03) -> ToxicityModel:
    """Train embeddings and softmax on texts with a label and a weight each, given as entries
    (text, bucket, share). Buckets that fewer than ``least`` texts have keep the zero vector,
    and ``decay`` draws all others towards it, so single texts are not learnt by heart."""
    common = np.bincount(gram, minlength=1 << BUCKET_BITS) >= least
    kept = common[gram]
    doc, gram, share = doc[kept], gram[kept], share[kept] * np.float32(SHARPNESS)
    known = np.flatnonzero(common)
    gram = (np.cumsum(common, dtype=np.int32) - 1)[gram]
    rng = np.random.default_rng(0)
    prior = weight[label == 1].sum()
    parts = [np.zeros((len(known), DIMENSIONS)), rng.normal(0, 1, DIMENSIONS), np.log([prior / (1 - prior)])]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    for step in range(1, rounds + 1):
        vectors, softmax, bias = parts
        odds = np.bincount(doc, share * (vectors @ softmax)[gram], len(label)) + bias[0]
        error = weight * (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - label)
        pull = np.bincount(gram, share * error[doc], len(known))
        slopes = [np.outer(pull, softmax) + decay * vectors, pull @ vectors, np.array([error.sum()])]
        for part, slope, (mean, square) in zip(parts, slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            part -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[known] = parts[0] @ parts[1]
    return ToxicityModel(weights, float(parts[2][0]))


def _constant(labels: Iterable[int]) -> ToxicityModel:
    return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 50.0 if 1 in labels else -50.0)


def train(labelled: DataFrame, per_class: int = 1200, texts: DataFrame | None = None) -> ToxicityModel:
    """Fit on rows (doc_id, text, label 0 or 1; other labels are ignored). Where the texts are in
    a table of their own, ``texts`` (doc_id, text), only those of the chosen rows are moved.

    At most ``per_class`` rows of each label, chosen by a hash of doc_id, are used; each
    label keeps the weight that its share of all labelled rows gives it. Without rows of both
    labels every text gets the same score: the share of label 1, or 0 without any rows.
    """
    labelled = labelled.where(F.col("label").isin(0, 1))
    shares = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(shares) < 2:
        return _constant(shares)
    chosen = [
        labelled.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for label in (0, 1)
    ]
    rows = chosen[0].unionAll(chosen[1])
    if texts is not None:
        # At most 2 * per_class ids and labels are broadcast.
        rows = texts.select("doc_id", "text").join(F.broadcast(rows.select("doc_id", "label")), "doc_id")
    bags = rows.select("label", "text").mapInArrow(_bags, "label int, buckets array<int>, shares array<float>").toArrow()
    found = bags.column("label").unique().to_pylist()
    return fit(*_entries(bags, shares)) if len(found) == 2 else _constant(found)


def _entries(bags: pa.Table, shares: dict[int, int]) -> tuple[np.ndarray, ...]:
    """The arguments of fit(): labels, weights, and the entries of all bags."""
    label = bags.column("label").to_numpy()
    buckets, share = (bags.column(c).combine_chunks() for c in ("buckets", "shares"))
    doc = np.repeat(np.arange(len(label), dtype=np.int32), buckets.value_lengths().to_numpy(False))
    weight = np.where(label == 1, shares[1] / (label == 1).sum(), shares[0] / (label == 0).sum()) / sum(shares.values())
    return label, weight, doc, buckets.flatten().to_numpy(False), share.flatten().to_numpy(False)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with one more column ``toxicity`` (0 to 1); a column of that name is replaced.
    Whole texts are scored; a null or empty text gets the score of an empty one."""
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    @frees_memory
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, size=SMALL_CHUNK_BYTES):
            scores = pa.array(shared.value.scores(chunk.column("text")))
            yield pa.RecordBatch.from_arrays([*chunk.columns, scores], [*names, "toxicity"])

    return docs.mapInArrow(add, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))

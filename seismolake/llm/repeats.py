"""Remove passages that stand more than once in a corpus.

Every place in a text begins a passage of ``width`` words. Passages are split by prefixes of
varying length into groups that spread evenly: a prefix ends with the seven words of smallest hash
among the first ``width``, so equal passages always meet in one group and frequent phrases alone
never gather one. Within a group the passages are sorted by hashes of their prefix and of their
other words; neighbours that are equal in both are repeats.

Most places are dropped before any of that: if a passage repeats, so do the seven words that
end its prefix, and these are counted first for a few places in a hundred only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators.components import stored
from .sieve import Sieve, build_sieve
from .textarrays import SMALL_CHUNK_BYTES, Spans, frees_memory, text_chunks, utf8, word_hashes, words

ANCHOR = 7

#: Suffixes a task holds to merge those of equal passages before they are shuffled.
HELD = 1_000_000

_SUFFIX = "prefix long, rest long, text_id long, start int, length int"
_NAMES = ["prefix", "rest", "text_id", "start", "length"]


class _Windows:
    """All windows of ``width`` words of a chunk of texts: where each starts, its text, and its
    anchor, the place of the smallest hash of ANCHOR words inside it."""

    def __init__(self, texts: pa.Array, width: int):
        data, offsets = utf8(texts)
        starts, ends, self.first = words(data, offsets)
        self.spans = Spans(word_hashes(data, starts, ends))
        count = np.maximum(np.diff(self.first) - width + 1, 0)
        self.text = np.repeat(np.arange(len(count)), count)
        self.start = np.arange(len(self.text)) - np.repeat(np.cumsum(count) - count, count) + self.first[self.text]
        places = np.arange(max(len(starts) - ANCHOR + 1, 0))
        hashes = self.spans.hashes(places, places + ANCHOR)
        # Smallest over a sliding window, by doubling the span that each place knows.
        reach, lowest = 1, hashes
        span = width - ANCHOR + 1
        while 2 * reach <= span:
            lowest = np.minimum(lowest[:-reach], lowest[reach:]) if len(lowest) > reach else lowest[:0]
            reach *= 2
        if len(self.start):
            self.anchor = np.minimum(lowest[self.start], lowest[self.start + span - reach])
        else:
            self.anchor = np.empty(0, np.uint64)
        self.hashes, self.offsets = hashes, range(span)

    def prefix_ends(self, start: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """The word behind the first anchor of each given window."""
        ends = np.zeros(len(start), np.int64)
        open_ = np.arange(len(start))
        for k in self.offsets:
            hit = self.hashes[start[open_] + k] == anchor[open_]
            ends[open_[hit]] = start[open_[hit]] + k + ANCHOR
            open_ = open_[~hit]
        return ends


def _anchors(docs: DataFrame, width: int) -> DataFrame:
    """Keys of anchors that stand at two or more places."""

    @frees_memory
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, size=SMALL_CHUNK_BYTES):
            found = _Windows(chunk.column("text"), width)
            changed = np.ones(len(found.anchor), bool)
            changed[1:] = (found.anchor[1:] != found.anchor[:-1]) | (found.text[1:] != found.text[:-1])
            # Neighbouring windows share a place until it is left behind.
            changed[1:] |= found.hashes[found.start[:-1]] == found.anchor[:-1]
            codes, keys = pd.factorize(found.anchor[changed].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.bincount(codes, minlength=len(keys)))], ["key", "n"])

    counted = docs.select("text").mapInArrow(scan, "key long, n long")
    return counted.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").select("key")


def _ranges(text_id: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ranges covered by the windows at the given places, joined where they touch."""
    order = np.lexsort((start, text_id))
    text_id, start = text_id[order], start[order]
    new = np.ones(len(start), bool)
    new[1:] = (text_id[1:] != text_id[:-1]) | (start[1:] > start[:-1] + width)
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(start)] - 1 if len(first) else first
    return text_id[first], start[first], start[last] - start[first] + width


def _batch(prefix, rest, text_id, start, length) -> pa.RecordBatch:
    kinds = [pa.int64()] * 3 + [pa.int32()] * 2
    return pa.RecordBatch.from_arrays([pa.array(x.astype(k.to_pandas_dtype())) for x, k in zip((prefix, rest, text_id, start, length), kinds, strict=True)], _NAMES)


def _found(text_id: np.ndarray, start: np.ndarray, width: int) -> pa.RecordBatch:
    """Ranges as rows of the table of passages: they have a length, and are spread by their text."""
    text_id, start, length = _ranges(text_id, start, width)
    return _batch(text_id, start, text_id, start, length)


def _suffixes(docs: DataFrame, width: int, sieve: Sieve) -> DataFrame:
    """Places whose passage may repeat, one row for each distinct passage and task. Passages that a
    task sees twice are repeats already: their ranges are rows with a length above 0, and one
    row with start -1 stands for them towards other tasks."""

    def merge(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        prefix, rest, text_id, start = np.concatenate(held, axis=1)
        codes, _ = pd.factorize(prefix ^ (rest * 3))
        many = np.bincount(codes)[codes] > 1 if len(codes) else np.empty(0, bool)
        if many.any():
            yield _found(text_id[many], start[many], width)
        chosen = ~many | ~pd.Series(codes).duplicated().to_numpy()
        start = np.where(many, -1, start)
        yield _batch(prefix[chosen], rest[chosen], text_id[chosen], start[chosen], np.zeros(int(chosen.sum())))

    @frees_memory
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for chunk in text_chunks(batches, size=SMALL_CHUNK_BYTES):
            found = _Windows(chunk.column("text"), width)
            keep = sieve.passes(found.anchor)
            start, text = found.start[keep], found.text[keep]
            cut = found.prefix_ends(start, found.anchor[keep])
            prefix, rest = found.spans.hashes(start, cut), found.spans.hashes(cut, start + width)
            ids = chunk.column("text_id").to_numpy(False)[text]
            held.append(np.stack([prefix.view(np.int64), rest.view(np.int64), ids, start - found.first[text]]))
            if sum(h.shape[1] for h in held) > HELD:
                yield from merge(held)
                held = []
        if held:
            yield from merge(held)

    return docs.select("text_id", "text").mapInArrow(scan, _SUFFIX)


def _equal_neighbours(width: int):
    """Walks sorted groups of passages and returns the ranges of those that repeat."""

    def repeats(table: np.ndarray) -> Iterator[pa.RecordBatch]:
        ready = table[4] > 0
        if ready.any():
            yield _batch(*table[:, ready])
        table = table[:, ~ready]
        # A row that shares prefix and rest with the one before begins the same passage.
        node = np.cumsum(np.r_[True, (table[:2, 1:] != table[:2, :-1]).any(0)][: table.shape[1]])
        repeated = (np.bincount(node)[node] > 1) & (table[3] >= 0) if len(node) else np.empty(0, bool)
        if repeated.any():
            yield _found(table[2][repeated], table[3][repeated], width)

    @frees_memory
    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((5, 0), np.int64)
        for batch in batches:
            table = np.concatenate([rest, np.stack([batch.column(c).to_numpy(False).astype(np.int64) for c in _NAMES])], axis=1)
            # The last passage may go on in the next batch; each task gave it one row.
            changes = np.flatnonzero((table[:2, 1:] != table[:2, :-1]).any(0)) + 1
            cut = changes[-1] if len(changes) else 0
            yield from repeats(table[:, :cut])
            rest = table[:, cut:]
        yield from repeats(rest)

    return walk


def repeated_ranges(texts: DataFrame, width: int = 35) -> DataFrame:
    """(text_id, start, length): word ranges of ``texts`` (text_id long, text) covered by
    passages of ``width`` words that begin anywhere else too. Ranges may overlap."""
    sieve = build_sieve(stored(_anchors(texts, width), "anchors"))
    groups = _suffixes(texts, width, sieve).repartition("prefix").sortWithinPartitions("prefix", "rest")
    return groups.mapInArrow(_equal_neighbours(width), _SUFFIX).select("text_id", "start", "length")


def remove_repeats(docs: DataFrame, width: int = 35) -> DataFrame:
    """``docs`` without the words that lie in a passage of ``width`` words that also begins
    anywhere else, in the same text or another; passages are judged on the input alone.

    Two columns are added, or replaced: n_words, the words of the text before, and n_removed.
    A text that loses nothing stays as it is to the byte; from others the words go with the
    white space behind them. A null text stays null and has no words. Repeated rows repeat each
    other's passages. A column named text_id is not allowed.
    """
    docs = docs.drop("n_words", "n_removed")
    keyed = docs.withColumn("text_id", F.xxhash64("doc_id", "text"))
    ranges = stored(repeated_ranges(keyed, width), "repeated-ranges")
    touched = build_sieve(ranges.select(F.col("text_id").alias("key")).distinct())
    names = docs.columns
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])

    @frees_memory
    def untouched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, size=SMALL_CHUNK_BYTES):
            chunk = chunk.filter(pa.array(~touched.passes(chunk.column("text_id").to_numpy(False))))
            _, _, first = words(*utf8(chunk.column("text")))
            columns = [chunk.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(first)), pa.array(np.zeros(len(chunk), np.int64))], [*names, "n_words", "n_removed"])

    @frees_memory
    def maybe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(touched.passes(batch.column("text_id").to_numpy(False))))

    @frees_memory
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, size=SMALL_CHUNK_BYTES):
            data, offsets = utf8(chunk.column("text"))
            starts, _, first = words(data, offsets)
            ranges = chunk.column("ranges")
            text = np.repeat(np.arange(len(chunk)), ranges.value_lengths().fill_null(0).to_numpy(False))
            begin = ranges.flatten().field("start").to_numpy(False) + first[text]
            end = begin + ranges.flatten().field("length").to_numpy(False)
            covered = np.cumsum(np.bincount(begin, minlength=len(starts) + 1) - np.bincount(end, minlength=len(starts) + 1))[:-1] > 0
            removed = np.diff(np.r_[0, np.cumsum(covered)][first])
            # A removed word takes the bytes up to the next word or the end of its text.
            behind = np.r_[starts[1:], len(data)]
            last = first[1:][first[1:] > first[:-1]] - 1
            behind[last] = offsets[1:][first[1:] > first[:-1]]
            gone = np.cumsum(np.bincount(starts[covered], minlength=len(data) + 1) - np.bincount(behind[covered], minlength=len(data) + 1))[:-1] > 0
            left = np.r_[0, np.cumsum(~gone)][offsets]
            texts = pa.LargeStringArray.from_buffers(len(chunk), pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone]))
            texts = pc.if_else(chunk.column("text").is_valid(), texts.cast(pa.string()), None)
            columns = [texts if c == "text" else chunk.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(first)), pa.array(removed)], [*names, "n_words", "n_removed"])

    lists = ranges.groupBy("text_id").agg(F.collect_set(F.struct("start", "length")).alias("ranges"))
    changed = keyed.mapInArrow(maybe, keyed.schema).join(lists, "text_id", "left")
    return keyed.mapInArrow(untouched, schema).unionAll(changed.mapInArrow(cut, schema))

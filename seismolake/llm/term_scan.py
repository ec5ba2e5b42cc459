"""Rank all documents for each item of a query set by the item's terms, without an index.

A term is a run of letters, digits and characters beyond ASCII; A-Z count as a-z. All terms of the
items form one Aho-Corasick automaton, which goes to every task and finds them in one pass over
each text. Terms are enclosed in blanks, in the automaton and in the texts, so that none is found
inside a longer one. The texts are read twice: first to count in how many documents each term
stands, then to score, where every task keeps the best documents of each item.

A term that stands ``tf`` times in a document of ``n`` terms adds to its score
w * (10^9 * tf div (1000 * tf + 8 * m)), with m = 25 + 75 * n * N div L and the term's weight
w = floor(1000 * ln((2 * N + 2) / (2 * df + 1))), over N documents with L terms, ``df`` of them
with this one. A term that an item repeats counts each time.

Items are handled in blocks, so that automaton and scores have a size that doesn't grow with the
number of items. Null texts have no terms. Documents without an id count in all statistics but
are not ranked; repeated rows are ranked one after another; an item repeated as a row, or several
rows of one item, count as one item with all their terms. Extra columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .textarrays import text_chunks, utf8

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Most items, and about how many characters of their texts, that are searched in one pass.
BLOCK_ITEMS, BLOCK_CHARS = 1000, 2_000_000

#: Most scores (texts times items) that a task holds at once.
MOST_SCORES = 2_000_000

#: Windows in which the tasks' best documents are cut down before they meet in one per item.
SHARES = 64

#: Each byte as the automaton reads it: lower case, and a blank for what separates terms.
_READ = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

RANKED = "item_id long, doc_id long, score long"


def _as_read(text: str) -> str:
    """UTF-8 bytes as characters of one byte each, since offsets are counted in bytes."""
    return text.encode().translate(_READ).decode("latin-1")


class TermBlock:
    """Some items and their terms, and the automaton that finds these."""

    def __init__(self, items: dict[int | None, Counter]):
        self.items = np.array(list(items), np.int64)
        numbers: dict[str, int] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        holders: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for i, terms in enumerate(items.values()):
            for term, times in terms.items():
                number = numbers.setdefault(term, len(numbers))
                holders[number].append((i, times))
        for term, number in numbers.items():
            self.automaton.add_word(f" {term} ", number)
        self.automaton.make_automaton()
        self.terms = len(numbers)
        # For each term the items that hold it, one after another, and how often.
        held = [holders[n] for n in range(self.terms)]
        self.holders = np.array([i for h in held for i, _ in h], np.int64)
        self.times = np.array([t for h in held for _, t in h], np.int64)
        self.ends = np.cumsum([len(h) for h in held], dtype=np.int64)

    def find(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, tf) of all terms found in the texts of a chunk, and the terms per text."""
        data, offsets = utf8(chunk.column("text"))
        # A blank on both sides of every text keeps terms of neighbours apart.
        read = np.full(len(data) + len(chunk) + 1, 32, np.uint8)
        starts = offsets[:-1] + np.arange(1, len(chunk) + 1)
        read[np.arange(len(data)) + np.repeat(np.arange(1, len(chunk) + 1), np.diff(offsets))] = np.frombuffer(_READ, np.uint8)[data]
        begins = np.flatnonzero((read[1:] != 32) & (read[:-1] == 32)) + 1
        lengths = np.diff(np.append(np.searchsorted(begins, starts), len(begins)))
        if not self.terms:
            return *np.empty((3, 0), np.int64), lengths
        hits = np.fromiter(chain.from_iterable(self.automaton.iter(read.tobytes().decode("latin-1"))), np.int64).reshape(-1, 2)
        text = np.searchsorted(starts, hits[:, 0] - 1, "right") - 1
        found, tf = np.unique(text * self.terms + hits[:, 1], return_counts=True)
        return found // self.terms, found % self.terms, tf, lengths


def _blocks(items: DataFrame) -> Iterator[TermBlock]:
    """The items, as they come from Spark one partition after another, in blocks of bounded size."""
    held: dict[int, Counter] = {}
    chars = 0
    rows = items.where("item_id is not null").select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    for item_id, text in rows.repartitionByRange("item_id").sortWithinPartitions("item_id").toLocalIterator():
        if item_id not in held and (len(held) == BLOCK_ITEMS or chars > BLOCK_CHARS):
            yield TermBlock(held)
            held, chars = {}, 0
        held.setdefault(item_id, Counter()).update(_as_read(text).split())
        chars += len(text)
    if held:
        yield TermBlock(held)


def _statistics(docs: DataFrame, block) -> tuple[int, int, np.ndarray]:
    """(N, L, df of each term of the block)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = block.value.terms
        df, filled, total = np.zeros(terms, np.int64), 0, 0
        for chunk in text_chunks(batches):
            _, term, _, lengths = block.value.find(chunk)
            df += np.bincount(term, minlength=terms)
            filled, total = filled + np.count_nonzero(lengths), total + int(lengths.sum())
        numbers = np.append(np.flatnonzero(df), [-1, -2])
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(np.append(df[df > 0], [filled, total]))], ["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    df = np.zeros(block.value.terms, np.int64)
    known = counted.term.to_numpy() >= 0
    df[counted.term[known]] = counted.n[known]
    others = dict(zip(counted.term[~known], counted.n[~known], strict=True))
    return int(others.get(-1, 0)), int(others.get(-2, 0)), df


def _slices(chunks: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    return (chunk.slice(at, rows) for chunk in chunks for at in range(0, len(chunk), rows))


def _best(item: np.ndarray, doc_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best rows of each item; equal scores by ascending id."""
    order = np.lexsort((doc_id, -score, item))
    first = np.flatnonzero(np.diff(item[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[rank < k]


def _scored(docs: DataFrame, block, statistics: tuple[int, int, np.ndarray], k: int) -> DataFrame:
    """Of each task, the ``k`` best documents of each item."""
    filled, total, df = statistics
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(n) + 1))) for n in df], np.int64)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        b: TermBlock = block.value
        item, doc_id, points = (np.empty(0, np.int64) for _ in range(3))
        least = np.ones(len(b.items), np.int64)  # the score that a document needs to count
        first = np.append(0, b.ends[:-1])
        for chunk in _slices(text_chunks(batches), max(1, MOST_SCORES // len(b.items))):
            text, term, tf, lengths = b.find(chunk)
            m = 25 + 75 * lengths * filled // max(total, 1)
            value = weights[term] * (10**9 * tf // (1000 * tf + 8 * m[text]))
            # Each found term counts for all items that hold it.
            spread = b.ends[term] - first[term]
            place = np.repeat(first[term] - np.cumsum(spread) + spread, spread) + np.arange(spread.sum())
            sums = np.zeros((len(chunk), len(b.items)), np.int64)
            np.add.at(sums, (np.repeat(text, spread), b.holders[place]), np.repeat(value, spread) * b.times[place])
            good, items = np.nonzero(sums >= least)
            item, points = np.append(item, items), np.append(points, sums[good, items])
            doc_id = np.append(doc_id, chunk.column("doc_id").to_numpy(False)[good])
            kept = _best(item, doc_id, points, k)
            item, doc_id, points = item[kept], doc_id[kept], points[kept]
            full = np.flatnonzero(np.bincount(item, minlength=len(b.items)) == k)
            lowest = np.full(len(b.items), np.iinfo(np.int64).max)
            np.minimum.at(lowest, item, points)
            least[full] = lowest[full]
        yield pa.RecordBatch.from_arrays([pa.array(b.items[item]), pa.array(doc_id), pa.array(points)], ["item_id", "doc_id", "score"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(score, RANKED)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents (doc_id, text) of each item (item_id, text) with a score above 0:
    item_id, rank from 1, doc_id, score. Equal scores rank by ascending doc_id."""
    spark = docs.sparkSession
    found = spark.createDataFrame([], RANKED)
    for terms in _blocks(items):
        block = spark.sparkContext.broadcast(terms)
        found = found.unionByName(_scored(docs, block, _statistics(docs, block), k))
    order = [F.desc("score"), F.asc("doc_id")]
    share = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= k)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")

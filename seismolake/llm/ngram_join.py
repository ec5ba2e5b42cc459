"""Jaccard similarity join of word-shingle sets by partition signatures.

Similar sets have most shingles in common, so a set with too many shingles of its own is
similar to none; most texts go by this rule before anything else is made of them.

Two sets that are similar enough differ in at most k shingles, where k follows from their
sizes. Sets are put into bands of like size; a band splits the domain of shingles into twice
k partitions, so two similar sets agree in half of them at least, and the hash of a partition's
content is a signature they share. A set therefore needs only its rarest signatures, a few more
than k; what many texts quote connects nothing. The smallest sets can differ by one shingle
only; their signatures are all subsets that leave one out.

Only sets that shared signatures connect are compared, and no two that are linked already
over others. Copies count as one set.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components, stored
from .sieve import Sieve, build_sieve
from .textarrays import SMALL_CHUNK_BYTES, frees_memory, gather, lower_ascii, mix, text_chunks, utf8, word_hashes, words

#: Shingles of the sets that one task compares with one another.
BLOCK_SHINGLES = 1_000_000

#: Shingles, of all sets together, that one task searches for repeated ones.
SEARCHED_SHINGLES = 2_000_000

#: Parts of the shingle domain that a set's outline counts its shingles in.
OUTLINE = 256


@dataclass(frozen=True)
class Threshold:
    """A Jaccard similarity in per cent. Sets of n shingles in all (each set's own counted) are
    similar enough if at most n * (100 - percent) / (100 + percent) shingles are in one only."""

    percent: int

    @property
    def growth(self) -> float:
        """Size of a band's largest sets in relation to its smallest: enough for similar sets
        to lie in one band or two neighbouring ones."""
        return max(1.3, 105 / self.percent)

    def differ(self, sizes: np.ndarray | int) -> np.ndarray | int:
        return sizes * (100 - self.percent) // (100 + self.percent)

    def band_starts(self, largest: int) -> np.ndarray:
        """Smallest sizes of the bands; below the first, similar sets differ by one at most."""
        starts = [-(-(100 + self.percent) // (100 - self.percent))]
        while starts[-1] <= largest:
            starts.append(int(starts[-1] * self.growth) + 1)
        return np.array(starts)


class ShingleSets:
    """Sets of shingles, as hashes: all shingles in a row, the number of each one's set, and the
    size of each set."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray):
        self.shingles, self.sizes = shingles, sizes
        self.owner = np.repeat(np.arange(len(sizes)), sizes)

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> ShingleSets:
        """The distinct shingles of each text. One with fewer words than a shingle is one shingle."""
        data, offsets = utf8(texts)
        data = lower_ascii(data)
        starts, ends, first = words(data, offsets)
        hashes = word_hashes(data, starts, ends)
        n_words = np.diff(first)
        count = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
        text = np.repeat(np.arange(len(count)), count)
        at = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + first[text]
        size = np.minimum(n_words, width)[text]
        shingles = np.zeros(len(text), np.uint64)
        for k in range(width):
            inside = k < size
            shingles[inside] = mix(shingles[inside] + hashes[at[inside] + k])
        fresh = ~pd.Series(mix(shingles + text.astype(np.uint64))).duplicated().to_numpy()
        return cls(shingles[fresh], np.bincount(text[fresh], minlength=len(count)))

    def ids(self) -> np.ndarray:
        """One number names a set: equal sets have equal sums in any order."""
        sums = np.r_[np.uint64(0), np.cumsum(mix(self.shingles + np.uint64(1)), dtype=np.uint64)]
        return mix(np.diff(sums[np.r_[0, np.cumsum(self.sizes)]]) + self.sizes.astype(np.uint64)).view(np.int64)

    def signatures(self, threshold: Threshold) -> list[np.ndarray]:
        """Signatures, the set and the band of each, and how many of the set's signatures in that
        band can be left out, if all sets leave out those that come last in one common order."""
        starts = threshold.band_starts(int(self.sizes.max(initial=0)))
        band = np.searchsorted(starts, self.sizes, "right")
        # The largest sets of a band may be similar to the smallest of the next.
        above = 100 * self.sizes >= threshold.percent * starts[np.minimum(band, len(starts) - 1)]
        differ = threshold.differ(2 * (starts * threshold.growth).astype(np.int64))
        found = [self._leave_one_out((band == 0) & (threshold.differ(2 * self.sizes + 1) > 0))]
        found += [self._partitions(np.flatnonzero(band > 0), band, differ)]
        found += [self._partitions(np.flatnonzero(above), band + 1, differ)]
        return [np.concatenate(column) for column in zip(*found, strict=True)]

    def _elements(self, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keep = of[self.owner]
        return self.shingles[keep], self.owner[keep]

    def _leave_one_out(self, of: np.ndarray) -> tuple[np.ndarray, ...]:
        shingles, owner = self._elements(of)
        values = mix(shingles + np.uint64(2))
        total = np.zeros(len(self.sizes), np.uint64)
        np.add.at(total, owner, values)
        whole = np.flatnonzero(of)
        keys, owner = np.r_[mix(total[owner] - values), mix(total[whole])], np.r_[owner, whole]
        return keys, owner, np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)

    def _partitions(self, of: np.ndarray, band: np.ndarray, differ: np.ndarray) -> tuple[np.ndarray, ...]:
        most = np.zeros(len(self.sizes), np.int64)
        most[of] = differ[band[of] - 1]
        cells = 2 * most
        begin = np.cumsum(cells) - cells
        shingles, text = self._elements(cells > 0)
        spread = mix(shingles + np.uint64(3))
        cell = begin[text] + ((spread >> np.uint64(32)) * cells[text].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        total = np.zeros(int(cells.sum()), np.uint64)
        np.add.at(total, cell, mix(spread))
        filled = np.bincount(cell, minlength=len(total)) > 0
        owner = np.repeat(np.arange(len(cells)), cells)
        # All partitions but ``most`` agree. Empty ones matter only to sets that have no more
        # filled ones than that; those sets leave nothing out.
        spare = np.bincount(owner, filled, len(cells)).astype(np.int64) - most
        name = (band[owner].astype(np.uint64) << np.uint64(32)) + (np.arange(len(owner)) - begin[owner]).astype(np.uint64)
        keep = filled | (spare[owner] <= 0)
        owner = owner[keep]
        return mix(total[keep] + mix(name[keep] + np.uint64(4))), owner, band[owner], np.maximum(spare - 1, 0)[owner]


def _copy_ids(set_ids: np.ndarray, doc_ids: pa.Array) -> np.ndarray:
    """A number for each document that tells copies of one text apart, as far as their ids do."""
    return mix(set_ids.view(np.uint64) + mix(doc_ids.fill_null(0).to_numpy(False).astype(np.uint64))).view(np.int64)


def _first_copies(batches: Iterable[pa.RecordBatch], width: int, firsts: Sieve) -> Iterator[tuple[ShingleSets, np.ndarray, np.ndarray]]:
    """For each chunk its sets, their ids, and which of them to use: one copy of each set, or a few."""
    seen = np.empty(0, np.int64)
    for chunk in text_chunks(batches, size=SMALL_CHUNK_BYTES):
        sets = ShingleSets.of_texts(chunk.column("text"), width)
        ids = sets.ids()
        usable = np.flatnonzero((sets.sizes > 0) & firsts.passes(_copy_ids(ids, chunk.column("doc_id"))) & ~np.isin(ids, seen))
        new = np.zeros(len(ids), bool)
        new[usable[np.unique(ids[usable], return_index=True)[1]]] = True
        seen = np.r_[seen[-100_000:], ids[new]]
        yield sets, ids, new


def _slots(shingles: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of the domain that each shingle lies in, and its place there in 32 bits."""
    return (shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), shingles.astype(np.uint32)


def _slot_keys(part: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return mix((part.astype(np.uint64) << np.uint64(32)) + slot).view(np.int64)


def _repeated(docs: DataFrame, width: int, firsts: Sieve, parts: int) -> DataFrame:
    """(key) of the slots that shingles of several sets fall in. Four bytes of each shingle are
    shuffled, in sorted blocks."""

    @frees_memory
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets, _, new in _first_copies(batches, width, firsts):
            part, slot = _slots(np.sort(sets.shingles[new[sets.owner]]), parts)
            begin = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: len(part)])
            bounds = pa.array(np.r_[begin, len(part)].astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(part[begin].astype(np.int64)), pa.ListArray.from_arrays(bounds, pa.array(slot.view(np.int32)))], ["part", "slots"])

    def search(blocks: pa.Table) -> pa.Table:
        slots = np.sort(np.concatenate([x.flatten().to_numpy() for x in blocks.column("slots").chunks]).view(np.uint32))
        again = np.unique(slots[1:][slots[1:] == slots[:-1]])
        return pa.table({"key": _slot_keys(np.full(len(again), blocks.column("part")[0].as_py()), again)})

    return docs.mapInArrow(deal, "part long, slots array<int>").groupBy("part").applyInArrow(search, "key long")


def _comparable(docs: DataFrame, width: int, threshold: Threshold, firsts: Sieve, repeated: Sieve, parts: int) -> DataFrame:
    """(set_id, shingles) of the sets that have enough shingles in common with others."""

    @frees_memory
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets, ids, new in _first_copies(batches, width, firsts):
            alone = np.bincount(sets.owner, ~repeated.passes(_slot_keys(*_slots(sets.shingles, parts))), len(ids))
            new &= 100 * alone <= (100 - threshold.percent) * sets.sizes
            bounds = pa.array(np.r_[0, np.cumsum(sets.sizes[new])].astype(np.int32))
            kept = pa.array(sets.shingles[new[sets.owner]].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(ids[new]), pa.ListArray.from_arrays(bounds, kept)], ["set_id", "shingles"])

    return docs.mapInArrow(scan, "set_id long, shingles array<long>").dropDuplicates(["set_id"])


def _buckets(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """(key, set_id) for the rarest signatures of each set, as far as other sets have them too."""

    @frees_memory
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "shingles", SMALL_CHUNK_BYTES):
            lists = chunk.column("shingles")
            shingle_sets = ShingleSets(lists.flatten().to_numpy().view(np.uint64), np.diff(lists.offsets.to_numpy()))
            keys, owner, band, surplus = shingle_sets.signatures(threshold)
            set_ids = chunk.column("set_id").to_numpy()[owner]
            columns = [keys.view(np.int64), set_ids, band.astype(np.int32), surplus.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "set_id", "band", "surplus"])

    signatures = sets.mapInArrow(scan, "key long, set_id long, band int, surplus int")
    shared = signatures.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
    place = F.row_number().over(Window.partitionBy("set_id", "band").orderBy(F.desc("holders"), "key"))
    return signatures.join(shared, "key").withColumn("place", place).where("place > surplus").select("key", "set_id")


def _outlines(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set, how many of its shingles lie in each part of the domain, 127 at most."""
    part = (shingles.view(np.uint64) >> np.uint64(32)).astype(np.int64) % OUTLINE
    counts = np.bincount(np.repeat(np.arange(len(sizes)) * OUTLINE, sizes) + part, minlength=len(sizes) * OUTLINE)
    return np.minimum(counts, 127).astype(np.int8).reshape(-1, OUTLINE)


def _link_cluster(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, threshold: Threshold) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all similar sets given; with two sides, pairs from one
    side to the other only. Sets that are connected already are not compared again."""
    sizes = np.array([len(x) for x in sets])
    order = np.argsort(sizes, kind="stable")
    ids, side, sizes = ids[order], side[order], sizes[order]
    shingles = np.concatenate([sets[i] for i in order])
    flat, names = pd.factorize(shingles)
    starts = np.cumsum(sizes) - sizes
    outlines = _outlines(shingles, sizes)
    root, across = np.arange(len(ids)), side.min() != side.max()
    marked = np.zeros(len(names), bool)
    links = []
    for x in range(len(ids)):
        # Later sets are as large or larger, up to where they are too large to be similar.
        stop = np.searchsorted(sizes, sizes[x] * 100 // threshold.percent, "right")
        others = np.arange(x + 1, stop)
        others = others[(root[others] != root[x]) & (~across | (side[others] != side[x]))]
        # Outlines differ by no more than their sets do, and are quicker to compare.
        apart = np.abs(outlines[others] - outlines[x]).sum(axis=1, dtype=np.int32)
        others = others[apart <= threshold.differ(sizes[x] + sizes[others])]
        if not len(others):
            continue
        own = flat[starts[x] : starts[x] + sizes[x]]
        marked[own] = True
        hits = marked[gather(flat, starts[others], sizes[others])]
        common = np.add.reduceat(hits, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        marked[own] = False
        found = others[100 * common >= threshold.percent * (sizes[x] + sizes[others] - common)]
        if len(found):
            joined, at = np.unique(root[found], return_index=True)
            links += [(int(ids[x]), int(ids[y])) for y in found[at]]
            root[np.isin(root, joined)] = root[x]
    return links


def _compare(threshold: Threshold):
    def compare(sets: pd.DataFrame) -> pd.DataFrame:
        links: list[tuple[int, int]] = []
        for _, cluster in sets.groupby("cluster"):
            links += _link_cluster(cluster["set_id"].to_numpy(), cluster["shingles"].to_list(), cluster["side"].to_numpy(), threshold)
        return pd.DataFrame(links, columns=["a", "b"]).astype("int64")

    return compare


def _similar(buckets: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Links (a, b) that connect all similar sets among those that share signatures.

    Sets connected by shared signatures form a cluster. Small clusters are compared many to a
    task; a large one is cut into slices, and each pair of slices is a task of its own.
    """
    leads = buckets.groupBy("key").agg(F.min("set_id").alias("lead"))
    clusters = connected_components(buckets.join(leads, "key").select(F.col("set_id").alias("a"), F.col("lead").alias("b")))
    members = sets.join(clusters, sets["set_id"] == clusters["node"]).select("set_id", "shingles", F.col("component_id").alias("cluster"))
    members = stored(members, "clustered-sets")
    size = F.sum(F.size("shingles"))
    bins = (members.agg(size).first()[0] or 0) // BLOCK_SHINGLES + 1
    large = members.groupBy("cluster").agg(size.alias("size")).where(F.col("size") > BLOCK_SHINGLES)
    large = large.select("cluster", F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int").alias("slices"))
    single = F.col("slices").isNull()
    slices = F.coalesce("slices", F.lit(1))
    return (
        members.join(large, "cluster", "left")
        .withColumn("side", F.pmod(F.xxhash64("set_id"), slices).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), slices - 1)))
        .withColumn("task", F.when(single, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(F.col("cluster")))
        .groupBy("task", single, F.least("side", "other"), F.greatest("side", "other"))
        .applyInPandas(_compare(threshold), "a long, b long")
    )


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id reachable over
    pairs whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` per
    cent or more (1 to 99).

    Words are lower-cased (A-Z). A text with fewer than ``width`` words is one shingle; a text
    without words, or null, has none and is linked with nothing. Copies are linked. Repeated
    rows each keep their row; other columns are ignored.
    """

    threshold = Threshold(percent)

    @frees_memory
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, size=SMALL_CHUNK_BYTES):
            sets = ShingleSets.of_texts(chunk.column("text"), width)
            ids, empty = sets.ids(), sets.sizes == 0
            copies = _copy_ids(ids, chunk.column("doc_id"))
            columns = [chunk.column("doc_id"), pa.array(sets.sizes), pa.array(ids, mask=empty), pa.array(copies, mask=empty)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "copy_id"])

    docs = docs.select("doc_id", "text")
    texts = stored(docs.mapInArrow(describe, "doc_id long, n_shingles long, set_id long, copy_id long"), "shingle-sets")
    firsts = texts.where("set_id is not null").groupBy("set_id").agg(F.min("copy_id").alias("key"), F.max("n_shingles").alias("size"))
    firsts = stored(firsts.select("key", "size"), "first-copies")
    parts = (firsts.agg(F.sum("size")).first()[0] or 0) // SEARCHED_SHINGLES + 1
    first = build_sieve(firsts.select("key"))

    repeated = build_sieve(stored(_repeated(docs, width, first, parts), "repeated-shingles"))
    sets = stored(_comparable(docs, width, threshold, first, repeated, parts), "compared-sets")
    buckets = stored(_buckets(sets, threshold), "buckets")

    groups = connected_components(_similar(buckets, sets, threshold))

    texts = texts.join(groups, texts["set_id"] == groups["node"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "set_id").alias("group"))
    smallest = texts.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return texts.join(smallest, "group", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))

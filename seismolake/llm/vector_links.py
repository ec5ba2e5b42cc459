"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Many lists each sort the vectors of a label by one random projection. A list is cut into
cells by the signs of a few more projections, so that it stays short however many vectors
there are. Two vectors collide in a list if they share a cell and one lies in the window
around the other. Pairs that collide in enough lists are verified by their cosine. How many
lists are kept, and how many collisions count as enough, follows from the share of pairs at
the threshold that must be found.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import acos, comb, erf, log2, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components, stored
from .vector_search import usable

#: Vectors that one cell should hold on average, and rows of a cell that one task compares.
CELL_ROWS, SLICE_ROWS = 8192, 4096

#: Half the window, in standard deviations of the distance of a pair at the threshold.
WINDOW = 2.0


@dataclass(frozen=True)
class Lists:
    """Sorted lists for one run: how many, sign bits of a cell, collisions a pair needs, and
    half the width of the window."""

    count: int
    signs: int
    needed: int
    reach: float

    def directions(self, size: int) -> np.ndarray:
        return np.random.default_rng(11).normal(size=(size, self.count * (self.signs + 1)))

    def places(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's cell and its projection, for every list (columns)."""
        values = (units @ self.directions(units.shape[1])).reshape(len(units), self.count, self.signs + 1)
        return (values[:, :, 1:] > 0) @ (1 << np.arange(self.signs)), values[:, :, 0]


def calibrate(rows: int, threshold: float, recall: float, needed: int = 2) -> Lists:
    """The fewest lists in which a pair at the threshold collides ``needed`` times or more
    with probability ``recall``; more similar pairs collide more often."""
    signs = max(1, round(log2(max(rows, 1) / CELL_ROWS))) if rows > CELL_ROWS else 1
    chance = (1 - acos(threshold) / pi) ** signs * erf(WINDOW / sqrt(2))
    count = needed
    while 1 - sum(comb(count, i) * chance**i * (1 - chance) ** (count - i) for i in range(needed)) < recall:
        count += 1
    return Lists(count, signs, needed, WINDOW * sqrt(2 - 2 * threshold))


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # else squares of extreme values overflow
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Group numbers after linking rows a and b."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        step = np.arange(len(root))
        np.minimum.at(step, high[apart], low[apart])
        while (step[step] != step).any():
            step = step[step]
        root = step[root]


def _compare(lists: Lists, threshold: float):
    """Verified links inside one cell of one list: per vector its linked copies there, and a
    vector of its group. A pair counts in the first list in which it collides."""

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        number = int(cell["list"].iloc[0])
        units = _unit(cell["vector"])
        cells, values = lists.places(units)
        order = np.argsort(values[:, number], kind="stable")
        units, cells, values = units[order], cells[order], values[order]
        ids, copies, side = (cell[c].to_numpy()[order] for c in ("vec_id", "copies", "side"))
        across = side.min() != side.max()
        behind = np.searchsorted(values[:, number], values[:, number] + lists.reach, "right")
        found, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        start = 0
        while start < len(ids):
            stop = start + 1
            pairs = behind[start] - start
            while stop < len(ids) and pairs < 500_000:
                pairs += behind[stop] - stop
                stop += 1
            width = behind[start:stop] - np.arange(start, stop) - 1
            a = np.repeat(np.arange(start, stop), width)
            b = np.arange(len(a)) - np.repeat(np.cumsum(width) - width, width) + a + 1
            if across:
                a, b = a[side[a] != side[b]], b[side[a] != side[b]]
            count = np.zeros(len(a), np.int16)
            first = np.full(len(a), lists.count, np.int16)
            for k in range(lists.count - 1, -1, -1):
                meets = (cells[a, k] == cells[b, k]) & (np.abs(values[a, k] - values[b, k]) <= lists.reach)
                count += meets
                first[meets] = k
            chosen = (count >= lists.needed) & (first == number)
            a, b = a[chosen], b[chosen]
            linked = np.einsum("ij,ij->i", units[a], units[b]) >= threshold
            a, b = a[linked], b[linked]
            np.add.at(found, a, copies[b])
            np.add.at(found, b, copies[a])
            root = _join(root, a, b)
            start = stop
        hit = found > 0
        return pd.DataFrame({"vec_id": ids[hit], "links": found[hit], "other": ids[root[hit]]})

    return compare


def link_vectors(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.995) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links (other vectors of the
    same label with a cosine of ``threshold`` or more), component_id (smallest vec_id
    reachable over links) and kept (whether that is the row itself).

    A pair exactly at the threshold is found with probability ``recall``, closer ones more
    surely, equal vectors always; no pair below the threshold is linked. Vectors that are null,
    empty, zero or not finite, and rows without a label, link with nothing. Vectors meet only
    those of their own length. Other columns are ignored.
    """
    vector = F.col("embedding")
    takes_part = F.col("label").isNotNull() & usable(vector) & F.exists(vector, lambda x: x != 0)
    keys = [F.when(takes_part, F.xxhash64(F.lit(seed), F.size(vector), vector)).alias(f"key{seed}") for seed in (1, 2)]
    rows = vectors.select("vec_id", "label", "embedding", *keys)
    same = ["label", "key1", "key2"]
    distinct = rows.where("key1 is not null").groupBy(*same).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.min_by("embedding", "vec_id").alias("vector"))
    distinct = stored(distinct, "distinct-vectors")
    lists = calibrate(distinct.count(), threshold, recall)

    def deal(batches):
        for batch in batches:
            for _, part in batch.groupby(batch["vector"].map(len)):
                cells, _ = lists.places(_unit(part["vector"]))
                for number in range(lists.count):
                    yield part.assign(list=number, cell=cells[:, number])

    dealt = distinct.select(F.col("first").alias("vec_id"), "label", "copies", "vector").mapInPandas(
        deal, f"vec_id long, label {dict(vectors.dtypes)['label']}, copies long, vector {dict(vectors.dtypes)['embedding']}, list int, cell long"
    ).withColumn("size", F.size("vector"))
    cell = ["list", "label", "size", "cell"]
    # A crowded cell is cut into slices, and each pair of slices is compared by its own task.
    crowded = dealt.groupBy(*cell).count().where(F.col("count") > SLICE_ROWS).select(*cell, F.ceil(F.col("count") / SLICE_ROWS).cast("int").alias("slices"))
    slices = F.coalesce("slices", F.lit(1))
    sliced = (
        dealt.join(crowded, cell, "left").withColumn("slices", slices)
        .withColumn("side", F.pmod(F.xxhash64("vec_id"), F.col("slices")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other"))
    )
    links = sliced.groupBy(*cell, "low", "high").applyInPandas(_compare(lists, threshold), "vec_id long, links long, other long")
    links = stored(links, "vector-links")
    counts = links.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    groups = distinct.select(*same, "first", "copies").join(counts, "first", "left").join(groups, F.col("first") == F.col("node"), "left")
    component = F.coalesce("component_id", "first", "vec_id")
    return rows.select("vec_id", *same).join(groups, same, "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )

"""Exact top-k inner-product search with KD-trees.

Vectors are dealt to shards. Each shard is split at medians into a tree whose nodes carry
tight bounding boxes. A query visits leaves in order of the best score that their box allows
and stops when no box can beat the k-th score it has. A query first searches one shard; the
k-th score found there goes with it to all others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import stored

#: Vectors in a shard, queries that meet a shard at once, and vectors in a leaf.
SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 8192, 4096, 128

_HITS = "query_id long, vec_id long, score long"


class BoxTree:
    """Median splits along the widest side of each node's bounding box."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        #: For each node its box (low, high), and either two children or a range of rows.
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        self.parts: list[tuple] = []
        self.order = np.arange(len(ids))
        self._split(0, len(ids))
        self.low, self.high = np.array(self.low), np.array(self.high)
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def _split(self, start: int, stop: int) -> int:
        rows = self.vectors[self.order[start:stop]]
        low, high = rows.min(0), rows.max(0)
        node = len(self.parts)
        self.low.append(low)
        self.high.append(high)
        self.parts.append((start, stop))
        if stop - start > LEAF_ROWS and (high > low).any():
            middle = (stop - start) // 2
            order = np.argpartition(rows[:, np.argmax(high - low)], middle)
            self.order[start:stop] = self.order[start:stop][order]
            self.parts[node] = (None, self._split(start, start + middle), self._split(start + middle, stop))
        return node

    def search(self, query_id: int, query: np.ndarray, limits: np.ndarray, k: int, floor: float) -> list[tuple[float, int]]:
        """Up to k best (score, -vec_id) of other vectors, none of them below ``floor``.
        ``limits`` has each node's highest possible score."""
        best: list[tuple[float, int]] = []
        queue = [(-limits[0], 0)]
        while queue:
            limit, node = heapq.heappop(queue)
            if -limit < floor:
                break
            part = self.parts[node]
            if part[0] is None:
                for child in part[1:]:
                    heapq.heappush(queue, (-limits[child], child))
                continue
            scores = self.vectors[part[0] : part[1]] @ query
            for i in np.flatnonzero(scores >= floor).tolist():
                hit = (scores[i], -int(self.ids[part[0] + i]))
                if -hit[1] == query_id:
                    continue
                if len(best) < k:
                    heapq.heappush(best, hit)
                elif hit > best[0]:
                    heapq.heapreplace(best, hit)
            if len(best) == k:
                floor = max(floor, best[0][0])
        return best


def _search_shard(k: int):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        hits: list[tuple[int, int, int]] = []
        if len(vectors) and len(queries):
            # Doubles hold integer products exactly up to 2**53; larger ones need integers.
            rows, asked = np.stack(vectors["vector"]), np.stack(queries["vector"])
            bound = float(np.abs(rows).max(initial=0)) * float(np.abs(asked).max(initial=0)) * rows.shape[1]
            kind = np.float64 if bound < 2**53 else object
            tree = BoxTree(vectors["vec_id"].to_numpy(), rows.astype(kind))
            asked = asked.astype(kind)
            up, down = np.maximum(asked, 0), np.minimum(asked, 0)
            limits = up @ tree.high.T + down @ tree.low.T
            for i, (query_id, floor) in enumerate(zip(queries["query_id"].tolist(), queries["floor"].tolist(), strict=True)):
                floor = -np.inf if floor is None or floor != floor else floor
                hits += [(query_id, -v, int(s)) for s, v in tree.search(query_id, asked[i], limits[i], k, floor)]
        return pd.DataFrame(hits, columns=["query_id", "vec_id", "score"]).astype("int64")

    return search


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not empty and has only finite components."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each row of ``queries``
    (both vec_id long, vector array<long>), as query_id, rank (from 1), vec_id, score.

    A row is no answer to a query of its own vec_id; ties go to the smaller vec_id. A query
    with fewer candidates gets them all. Vectors meet only vectors of their own length; null
    ids and vectors take no part. Repeated rows count once.
    """
    clean = lambda table: table.select("vec_id", "vector").where("vec_id is not null and size(vector) > 0").dropDuplicates(["vec_id", "vector"])
    vectors, queries = stored(clean(vectors), "vectors"), stored(clean(queries), "queries")
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    size = F.size("vector").alias("size")
    shard = lambda c: F.pmod(F.xxhash64(c), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)).cast("int").alias("block")

    dealt = vectors.select("vec_id", "vector", size, shard("vec_id").alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = queries.select(F.col("vec_id").alias("query_id"), "vector", size, block, shard("vec_id").alias("home"))

    def search(asked: DataFrame) -> DataFrame:
        keys = ["size", "shard", "block"]
        return dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(_search_shard(k), _HITS)

    none = F.lit(None).cast("double").alias("floor")
    first = stored(search(asked.select("query_id", "vector", "size", "block", F.col("home").alias("shard"), none)), "home-hits")
    floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor"))
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("home"))).alias("shard")
    rest = search(asked.join(floors, "query_id", "left").select("query_id", "vector", "size", "block", "floor", others))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        first.unionAll(rest).distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )

"""Follow a chain of links through a large ordered table, without walking it in one task.

Some plans are chains: each run or request starts where the one before it ended, and where it ends
depends on where it starts. Here every possible start is linked with its end first, all at once.
The chain is then found in three passes. Slices of the ordered table are contracted side by side:
each node learns where a chain that enters there leaves the slice. What is left are the few nodes
at which a slice can be entered, linked from slice to slice; repeated doubling finds those on the
chain. At last each slice lists its own part.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Nodes per slice, which a task holds at once: three numbers each.
SLICE_NODES = 1_000_000


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def first_at_least(rows: DataFrame, reach: str, values: DataFrame, stage: str) -> DataFrame:
    """``rows`` with ``found``: the smallest ``value`` of ``values`` that is at least ``reach``,
    null where there is none or ``reach`` is null."""
    both = rows.withColumn("value", F.col(reach)).unionByName(values.select("value", F.lit(True).alias("known")), allowMissingColumns=True)
    both = _stored(both.repartitionByRange("value").withColumn("slice", F.spark_partition_id()), f"{stage}/values")
    known = F.min(F.when(F.col("known"), F.col("value")))
    # One row per slice: the smallest value in any later one.
    later = both.groupBy("slice").agg(known.alias("first")).withColumn(
        "later", F.min("first").over(Window.orderBy("slice").rowsBetween(1, Window.unboundedFollowing)))
    here = known.over(Window.partitionBy("slice").orderBy(F.desc("value")))
    found = both.withColumn("here", here).where("known is null").join(F.broadcast(later), "slice", "left")
    return found.select(*rows.columns, F.when(F.col("value").isNotNull(), F.coalesce("here", "later")).alias("found"))


def running_total(rows: DataFrame, order: str, amount: str, out: str, stage: str) -> DataFrame:
    """``rows`` with ``out``: the sum of ``amount`` over all rows up to this one by ``order``.
    Rows are in ranges side by side; one number per range carries the sum over to the next."""
    ranged = _stored(rows.repartitionByRange(order).withColumn("slice", F.spark_partition_id()), f"{stage}/ranges")
    totals = ranged.groupBy("slice").agg(F.sum(amount).alias("total"))
    before = F.sum("total").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select("slice", F.coalesce(before, F.lit(0)).alias("before"))
    here = F.sum(amount).over(Window.partitionBy("slice").orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    return ranged.withColumn("here", here).join(F.broadcast(totals), "slice").select(*rows.columns, (F.col("before") + F.col("here")).alias(out))


def _slice_functions():
    """The two functions that work on a slice; being local, they travel with the job."""
    import numpy as np
    import pandas as pd

    def linked(pdf):
        """The slice in order, its successors, and for each node the place of its successor, or
        its own if that lies elsewhere."""
        pdf = pdf.sort_values("node")
        nodes, after = pdf["node"].to_numpy(), pdf["after"].fillna(-1).astype("int64").to_numpy()
        place = np.minimum(np.searchsorted(nodes, after), len(nodes) - 1)
        return pdf, np.where(nodes[place] == after, place, np.arange(len(nodes)))

    def contract(pdf):
        """Where a chain through each node leaves the slice, and after how many links."""
        pdf, to = linked(pdf)
        links = (to != np.arange(len(to))).astype("int64")
        while (links[to] > 0).any():
            links, to = links + links[to], to[to]
        return pd.DataFrame({"node": pdf["node"].to_numpy(), "after": pdf["after"].to_numpy()[to], "links": links + 1})

    def list_part(pdf):
        """The nodes on the chain, from the one where it enters the slice."""
        pdf, to = linked(pdf)
        found = []
        for at in pdf["seq"].notna().to_numpy().nonzero()[0][:1]:
            seq = int(pdf["seq"].iloc[at])
            found.append((pdf["node"].iloc[at], seq))
            while to[at] != at:
                at, seq = to[at], seq + 1
                found.append((pdf["node"].iloc[at], seq))
        return pd.DataFrame(found, columns=["node", "seq"]).astype("int64")

    return contract, list_part


def follow_links(links: DataFrame, start: int, stage: str, slice_nodes: int = SLICE_NODES) -> DataFrame:
    """(node, seq from 0) of all nodes on the chain that begins at ``start``.

    ``links`` has one row (node, after) per node, of whole numbers from 0 and below 2^53;
    ``after`` is a greater node, or null at the end. Tables in between are stored below ``stage``.
    """
    contract, list_part = _slice_functions()
    slices = math.ceil(max(1, links.count()) / slice_nodes)
    links = links.select(F.col("node").cast("long").alias("node"), F.col("after").cast("long").alias("after"))
    sliced = _stored(links.repartitionByRange(slices, "node").withColumn("slice", F.spark_partition_id()), f"{stage}/links")
    ways = _stored(sliced.groupBy("slice").applyInPandas(contract, "node long, after long, links long"), f"{stage}/ways")
    entries = ways.select(F.col("after").alias("node")).where("node is not null").distinct()
    first = F.col("node") == start
    jumps = [_stored(ways.where(first).unionByName(ways.where(~first).join(entries, "node", "left_semi")), f"{stage}/jumps-0")]
    while jumps[-1].where(first & F.col("after").isNotNull()).count():
        onward = jumps[-1].select(F.col("node").alias("after"), F.col("after").alias("further"), F.col("links").alias("more"))
        doubled = jumps[-1].join(onward, "after").select("node", F.col("further").alias("after"), (F.col("links") + F.col("more")).alias("links"))
        jumps.append(_stored(doubled, f"{stage}/jumps-{len(jumps)}"))
    found = jumps[0].where(first).select("node", F.lit(0).cast("long").alias("seq"))
    for n, jump in reversed(list(enumerate(jumps))):
        there = found.join(jump, "node").where("after is not null").select(F.col("after").alias("node"), (F.col("seq") + F.col("links")).alias("seq"))
        found = _stored(found.unionByName(there), f"{stage}/found-{n}")
    return sliced.join(found, "node", "left").groupBy("slice").applyInPandas(list_part, "node long, seq long")

"""Connected components of a link table, by repeated contraction.

In each step every node joins its neighbour of lowest random priority and the links are
redrawn between the joined nodes; a constant share of the nodes goes each time, so the steps
grow with the logarithm of the longest chain. Each step is a stored table: a lost executor
costs a task, not the steps before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back."""
    path = fresh_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component_id) for every node of ``links`` (a, b: numbers or text); the component id
    is the smallest node reachable. Self-links and repeated links are allowed; rows with a null
    end are ignored. A node with many links is summed up before it is shuffled."""
    links = stored(links.where("a is not null and b is not null").select("a", "b").distinct(), "links")
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    roots = ends.select("node", F.col("node").alias("root"))
    links = links.where("a <> b")
    step = 0
    while not links.isEmpty():
        step += 1
        priority = lambda c: F.struct(F.xxhash64(F.lit(step), c).alias("p"), F.col(c).alias("id"))
        both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = both.groupBy("a").agg(F.least(F.min(priority("b")), F.min(priority("a")))["id"].alias("to"))
        moves = stored(moves.withColumnRenamed("a", "from"), "moves")
        links = (
            links.join(moves, links["a"] == moves["from"]).select(F.col("to").alias("a"), "b")
            .join(moves.select("from", F.col("to").alias("c")), F.col("b") == F.col("from")).select("a", F.col("c").alias("b"))
            .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        )
        links = stored(links, "links")
        roots = roots.join(moves, roots["root"] == moves["from"], "left").select("node", F.coalesce("to", "root").alias("root"))
        roots = stored(roots, "roots")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    return roots.join(smallest, "root").select("node", "component_id")

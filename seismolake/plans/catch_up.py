"""Cut the event history into runs or requests that stay within the feed's row limit.

In both plans each part starts where the one before it ended, so they form a chain. Running counts
of events tell for every possible start where a part from there would end; ``follow_links`` picks
those that follow each other from the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timekeys import epoch_ms, floor_div, utc_text
from ..operators.chains import first_at_least, follow_links, running_total
from ..operators.events import prop
from ..sinks.fs import path_exists
from .lake import Lake

RUNS = "seq int, mark_before bigint, first_time bigint, last_time bigint, rows bigint, resumed boolean"


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _saved_runs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RUNS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], RUNS)


def catch_up_runs(spark: SparkSession, events: DataFrame, lake: Lake, cap: int = 20_000, stop_after_runs: int | None = None,
                  name: str = "catch_up") -> DataFrame:
    """Runs over all rows with a time: each takes, in order of time, the first ``cap`` rows above
    the mark and every further one of the last taken time, which becomes the mark.

    Every run is saved with its mark, ``last_time``. A later call goes on from the last one saved,
    needs nothing else, and finds the runs that an uninterrupted call would.
    """
    path, stage = lake.table(name), lake.staging("catch-up")
    last = _saved_runs(spark, path).agg(F.max(F.struct("seq", "last_time")).alias("last")).first()["last"]
    done, mark = (last["seq"], last["last_time"]) if last else (0, None)

    left = events.where(prop("time").isNotNull() if mark is None else prop("time") > mark)
    counts = left.groupBy(prop("time").alias("time")).agg(F.count(F.lit(1)).alias("n"))
    counts = _stored(running_total(counts, "time", "n", "upto", stage), f"{stage}/counts")
    total = counts.agg(F.max("upto")).first()[0]
    if total is None:
        return _saved_runs(spark, path)
    # A run that starts after so many rows ends at the first time that reaches the cap.
    starts = counts.select(F.col("upto").alias("node")).unionByName(spark.range(1).select(F.col("id").alias("node")))
    reach = F.when(F.col("node") < total, F.least(F.col("node") + cap, F.lit(total)))
    links = first_at_least(starts.withColumn("reach", reach), "reach", counts.select(F.col("upto").alias("value")), f"{stage}/ends")
    chain = follow_links(links.select("node", F.col("found").alias("after")), 0, f"{stage}/chain")
    chain = _stored(chain if stop_after_runs is None else chain.where(F.col("seq") <= stop_after_runs), f"{stage}/runs")

    ends = chain.join(counts, F.col("node") == F.col("upto")).select("seq", "upto", F.col("time").alias("last_time"))
    before = chain.select((F.col("seq") + 1).alias("seq"), F.col("node").alias("taken"))
    firsts = counts.select((F.col("upto") - F.col("n")).alias("taken"), F.col("time").alias("first_time"))
    marks = ends.select((F.col("seq") + 1).alias("seq"), F.col("last_time").alias("mark_before"))
    runs = ends.join(before, "seq").join(firsts, "taken").join(marks, "seq", "left").select(
        (F.col("seq") + done).cast("int").alias("seq"), F.coalesce("mark_before", F.lit(mark).cast("long")).alias("mark_before"),
        "first_time", "last_time", (F.col("upto") - F.col("taken")).alias("rows"), F.lit(done > 0).alias("resumed"))
    runs.write.mode("append").parquet(path)
    return _saved_runs(spark, path)


def plan_history_requests(events: DataFrame, limit: int, stage: str) -> DataFrame:
    """The fewest requests that return all events (event_time) again, each with fewer than
    ``limit``: seq, starttime, endtime, events, full.

    Requests begin and end at whole seconds and hold both, so an event right on a bound is in two.
    One of a single second may be full; all others are as long as they can be.
    """
    time = epoch_ms("event_time")
    second = floor_div(time, 1000)
    sharp = F.pmod(time, F.lit(1000)) == 0
    span = events.agg(F.min(second).alias("first"), (F.max(second) + 1).alias("last")).first()
    if span["first"] is None:
        return events.sparkSession.createDataFrame([], "seq int, starttime string, endtime string, events bigint, full boolean")
    # Events count from the second on that a request must reach to hold them. A request can start
    # right before such a second, at it, or after it.
    needed = events.groupBy(F.when(sharp, second).otherwise(second + 1).alias("second")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(sharp, 1)).alias("sharp"))
    near = needed.select(F.explode(F.array(F.col("second") - 1, F.col("second") + 1)).alias("second"), F.lit(0).alias("n"), F.lit(0).alias("sharp"))
    seconds = needed.unionByName(near).groupBy("second").agg(F.sum("n").alias("n"), F.sum("sharp").alias("sharp"))
    seconds = seconds.where(F.col("second").between(span["first"], span["last"]))
    seconds = _stored(running_total(seconds, "second", "n", "upto", stage), f"{stage}/seconds").withColumn("before", F.col("upto") - F.col("sharp"))

    reach = seconds.where(F.col("second") < span["last"]).select("second", (F.col("before") + limit).alias("reach"))
    filled = seconds.where("n > 0").select(F.col("upto").alias("value"), F.col("second").alias("overflow"))
    ends = first_at_least(reach, "reach", filled, f"{stage}/ends").join(filled, F.col("found") == F.col("value"), "left")
    after = F.greatest(F.col("second") + 1, F.coalesce(F.col("overflow") - 1, F.lit(span["last"])))
    # Seconds before 1970 are below 0, so the chain counts them from the first one.
    node = lambda c: (c - span["first"]).cast("long")
    links = ends.select(node(F.col("second")).alias("node"), node(after).alias("after"))
    links = links.unionByName(events.sparkSession.range(1).select(F.lit(span["last"] - span["first"]).alias("node"), F.lit(None).cast("long").alias("after")))
    chain = _stored(follow_links(links, 0, f"{stage}/chain"), f"{stage}/bounds").withColumn("second", F.col("node") + span["first"])
    bounds = chain.join(seconds, "second")
    starts = bounds.select("seq", F.col("second").alias("start"), "before")
    stops = bounds.select((F.col("seq") - 1).alias("seq"), F.col("second").alias("end"), "upto")
    held = F.col("upto") - F.col("before")
    return starts.join(stops, "seq").select(F.col("seq").cast("int").alias("seq"), utc_text(F.col("start") * 1000).alias("starttime"),
                                            utc_text(F.col("end") * 1000).alias("endtime"), held.alias("events"), (held >= limit).alias("full"))

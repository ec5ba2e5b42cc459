"""Newest deliveries by event time, as the feed's capped, time-ordered answer returns them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timekeys import MS_PER_HOUR, floor_to
from .events import prop


def latest_events(events: DataFrame, limit: int = 20_000) -> DataFrame:
    """The ``limit`` newest deliveries with a time, ranked 1..n.

    Order: time desc, feature_id asc, updated desc (nulls last), fetched_at desc. To keep the
    final single-task merge small on any input size, the rows are first cut at the newest
    hour whose cumulative count reaches ``limit`` (hour counts are a tiny partial aggregate),
    so each partition's local top-k only sees rows that can make the answer.
    """
    rows = events.filter(prop("time").isNotNull()).select(
        "feature_id", prop("time").alias("time"), prop("updated").alias("updated"),
        prop("mag").alias("mag"), "fetched_at")
    hours = rows.groupBy(floor_to(F.col("time"), MS_PER_HOUR).alias("h")).agg(
        F.count(F.lit(1)).alias("n"))
    running = hours.withColumn("cum", F.sum("n").over(
        Window.orderBy(F.desc("h")).rowsBetween(Window.unboundedPreceding, 0)))
    cutoff = running.filter(F.col("cum") >= limit).agg(F.max("h")).scalar()
    kept = rows.filter(F.col("time") >= F.coalesce(cutoff, F.lit(-(2 ** 63))))
    order = [F.desc("time"), F.asc("feature_id"), F.desc_nulls_last("updated"), F.desc("fetched_at")]
    top = kept.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "feature_id", "time", "updated", "mag", "fetched_at")

"""Approximate summaries: distinct counts (HyperLogLog) and quantiles (Greenwald-Khanna).

Both sketches are mergeable aggregation buffers, so Spark builds them per partition and only
the sketches cross the shuffle, whatever the skew of the grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timekeys import MS_PER_HOUR, floor_to
from .events import lag_ms, prop
from .revisions import latest_revisions

# Quantile sketch accuracy: rank error is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]
# 2**14 registers: exact for small hours, within about 1% for hours with many thousand ids.
DISTINCT_LG_K = 14


def approx_distinct_features_hourly(events: DataFrame) -> DataFrame:
    """Distinct feature_ids per UTC event hour, from one mergeable sketch per hour."""
    t = prop("time")
    return (events.filter(t.isNotNull()).groupBy(floor_to(t, MS_PER_HOUR).alias("hour_start"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("feature_id", DISTINCT_LG_K))
                 .alias("approx_features")))


def ingest_lag_quantiles(events: DataFrame) -> DataFrame:
    """Per network: rows and the 50th, 90th and 99th percentile of delivery lag in ms."""
    rows = (events.filter(prop("time").isNotNull() & prop("net").isNotNull())
            .select(prop("net").alias("net"), lag_ms().alias("lag_ms")))
    return (rows.groupBy("net")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.percentile_approx("lag_ms", QUANTILES, QUANTILE_ACCURACY).alias("q"))
            .select("net", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_magnitude_quantiles(events: DataFrame) -> DataFrame:
    """Per network: current events and the 50th, 90th and 99th percentile of their magnitude."""
    cur = latest_revisions(events).filter(F.col("net").isNotNull() & F.col("mag").isNotNull())
    return (cur.groupBy("net")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.percentile_approx("mag", QUANTILES, QUANTILE_ACCURACY).alias("q"))
            .select("net", "events", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                    F.col("q")[2].alias("q99")))


def approx_top_networks(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` networks delivering the most rows.

    A per-network count is a partial aggregate whose shuffle carries one row per network and
    partition, smaller than any frequency sketch, and it is exact, so it meets any error bound.
    """
    counts = (events.filter(prop("net").isNotNull())
              .groupBy(prop("net").alias("net")).agg(F.count(F.lit(1)).alias("approx_rows")))
    top = counts.orderBy(F.desc("approx_rows"), "net").limit(k)
    w = Window.orderBy(F.desc("approx_rows"), "net")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "net", "approx_rows")


def review_latency(events: DataFrame) -> DataFrame:
    """Per network: events that reached 'reviewed', and quantiles of how long that took.

    The delay of an event is from its event time to the landing of its first delivery with
    status 'reviewed' (the event time of that delivery). It tells how long automatic solutions
    stay unreviewed, and so how far back re-polls must reach to pick up the reviewed revision.
    """
    first = (events.filter((prop("status") == "reviewed") & prop("time").isNotNull())
             .groupBy("feature_id")
             .agg(F.min(F.struct(F.col("fetched_at"), prop("time").alias("time"),
                                 prop("net").alias("net"))).alias("f")))
    delays = first.select(F.col("f.net").alias("net"),
                          (F.unix_millis(F.col("f.fetched_at")) - F.col("f.time")).alias("delay_ms"))
    return (delays.filter(F.col("net").isNotNull()).groupBy("net")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.percentile_approx("delay_ms", QUANTILES, QUANTILE_ACCURACY).alias("q"))
            .select("net", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))

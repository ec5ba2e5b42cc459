"""Revision handling: newest version per event, version histories, status transitions, repeats.

The newest version is picked with one grouped ``max`` over an ordering struct, which Spark
aggregates partially on the map side before the shuffle on ``feature_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .events import prop

_MIN_LONG = -(2 ** 63)


def revision_order():
    """Greater is newer: a known ``updated`` beats a missing one, then the later landing wins."""
    return [F.coalesce(prop("updated"), F.lit(_MIN_LONG)).alias("o_updated"),
            F.col("fetched_at").alias("o_fetched")]


def latest_revisions(events: DataFrame) -> DataFrame:
    """One row per feature_id with its newest delivery's time, updated, mag, status and net."""
    best = F.max(F.struct(*revision_order(), prop("time").alias("time"),
                          prop("updated").alias("updated"), prop("mag").alias("mag"),
                          prop("status").alias("status"), prop("net").alias("net")))
    return (events.groupBy("feature_id")
            .agg(best.alias("b"), F.count(F.lit(1)).alias("deliveries"))
            .select("feature_id", "b.time", "b.updated", "b.mag", "b.status", "b.net",
                    "deliveries", (F.col("b.status") == "deleted").alias("is_deleted")))


def versions(events: DataFrame) -> DataFrame:
    """One row per (feature_id, updated): the latest landing of that revision."""
    return (events.filter(F.col("properties").isNotNull() & prop("updated").isNotNull())
            .groupBy("feature_id", prop("updated").alias("updated"))
            .agg(F.max(F.struct(F.col("fetched_at"), prop("mag").alias("mag"),
                                prop("status").alias("status"))).alias("v"))
            .select("feature_id", "updated", "v.mag", "v.status"))


def revision_changes(events: DataFrame) -> DataFrame:
    """Events with two or more versions: count, first and last magnitude, change, last status."""
    v = versions(events)
    return (v.groupBy("feature_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min(F.struct("updated", "mag")).alias("first"),
                 F.max(F.struct("updated", "mag", "status")).alias("last"))
            .filter(F.col("versions") >= 2)
            .select("feature_id", "versions", F.col("first.mag").alias("first_mag"),
                    F.col("last.mag").alias("last_mag"),
                    (F.col("last.mag") - F.col("first.mag")).alias("mag_change"),
                    F.col("last.status").alias("last_status")))


def event_version_history(events: DataFrame) -> DataFrame:
    """Every version of every event with its period of validity [valid_from, valid_to).

    A version is a distinct ``updated``, with the values of its last delivery; the newest one
    has no end. Repeated deliveries are combined before the shuffle and change nothing.
    """
    values = [prop(c).alias(c) for c in ("time", "mag", "status", "net", "place")]
    found = (events.filter(prop("updated").isNotNull())
             .groupBy("feature_id", prop("updated").alias("valid_from"))
             .agg(F.max(F.struct("fetched_at", *values)).alias("last"), F.min("fetched_at").alias("first_seen_at")))
    in_order = Window.partitionBy("feature_id").orderBy("valid_from")
    return found.select(
        "feature_id", F.row_number().over(in_order).alias("version"), "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"), "first_seen_at",
        *[F.col("last")[c].alias(c) for c in ("time", "mag", "status", "net", "place")])


def status_transitions(events: DataFrame) -> DataFrame:
    """Counts of (from_status, to_status) between consecutive versions of each event."""
    w = Window.partitionBy("feature_id").orderBy("updated")
    pairs = (versions(events)
             .select(F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
                     F.row_number().over(w).alias("n"))
             .filter(F.col("n") > 1))
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def exact_duplicate_deliveries(events: DataFrame) -> DataFrame:
    """Deliveries landed more than once, identical in every column (nulls equal to nulls)."""
    cols = events.columns
    return (events.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select("feature_id", "fetched_at", "copies"))

"""Current events matched against the latest contributor list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.lookups import latest_list
from .revisions import latest_revisions


def contributor_names(lookups: DataFrame) -> DataFrame:
    """Distinct trimmed names of the latest successful contributors list."""
    names = latest_list(lookups, "contributors").filter(F.col("name").isNotNull())
    return names.select(F.regexp_replace("name", r"^\s+|\s+$", "").alias("net")).distinct().withColumn("listed", F.lit(True))


def _current_with_listing(events: DataFrame, lookups: DataFrame) -> DataFrame:
    listed = contributor_names(lookups)
    return latest_revisions(events).join(listed, "net", "left").withColumn(
        "listed", F.coalesce("listed", F.lit(False)))


def unknown_contributor_events(events: DataFrame, lookups: DataFrame) -> DataFrame:
    cur = _current_with_listing(events, lookups)
    return cur.filter(~F.col("listed")).select("feature_id", "net", "time", "mag")


def contributor_event_counts(events: DataFrame, lookups: DataFrame) -> DataFrame:
    cur = _current_with_listing(events, lookups).filter(F.col("net").isNotNull())
    return (cur.groupBy("net")
            .agg(F.count(F.lit(1)).alias("events"), F.max("mag").alias("max_mag"),
                 F.first("listed").alias("listed")))

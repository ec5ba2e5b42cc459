"""The cleaned table of current events that analysts query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .events import prop


def _tidy(text: Column) -> Column:
    """Without surrounding white space; empty text is null."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def curated_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(live events, rejects without a time): one row per event, from its newest revision.

    Of deliveries with the greatest ``updated`` the one fetched last counts, then the one with
    the greatest values. Events whose newest status is 'deleted' are left out. The choice is a
    grouped maximum, so repeated deliveries are combined before the shuffle.
    """
    place = lambda n: F.try_element_at(F.col("geometry.coordinates"), F.lit(n))
    row = F.struct(
        F.timestamp_millis(prop("time")).alias("event_time"),
        place(1).alias("longitude"), place(2).alias("latitude"), place(3).alias("depth_km"),
        prop("mag").alias("mag"), F.lower(_tidy(prop("mag_type"))).alias("mag_type"),
        F.lower(_tidy(prop("type"))).alias("type"), prop("status").alias("status"),
        prop("net").alias("net"), _tidy(prop("place")).alias("place"), prop("felt").alias("felt"))
    newest = events.groupBy("feature_id").agg(
        F.max(F.struct(prop("updated").alias("updated"), "fetched_at", row.alias("row"))).alias("newest"))
    live = newest.select("feature_id", "newest.row.*").filter(~F.col("status").eqNullSafe("deleted"))
    return live.filter("event_time is not null"), live.filter("event_time is null")

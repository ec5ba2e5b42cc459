"""Row-level transforms of landed event deliveries (``quake_events``).

All of them are projections and filters Catalyst can fuse into one whole-stage-codegen span
with the Parquet scan; filters on ``properties.time`` / ``properties.mag`` are pushed into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.payloads import is_json_object
from ..functions.timekeys import (MS_PER_DAY, MS_PER_HOUR, epoch_ms, floor_to, hour_key_columns,
                                  hour_path, utc_text)

# Fields of the delivered properties struct, in stored order.
PROPERTY_FIELDS = ["time", "updated", "mag", "mag_type", "place", "type", "status", "net", "code",
                   "sources", "felt", "sig", "tsunami", "alert"]

# Open-ended extras the flattened view promotes to columns.
EXTRA_SCHEMA = "map<string,string>"

FLAT_COLUMNS = ["id", "geometry"] + PROPERTY_FIELDS + ["k", "note", "fetched_at"]


def prop(name: str) -> Column:
    return F.col(f"properties.{name}")


def geometry_text(geometry: Column) -> Column:
    """GeoJSON text of the geometry struct; a null geometry stays null."""
    return F.when(geometry.isNotNull(), F.to_json(geometry))


def parse_extra(extra: Column) -> Column:
    """The extra JSON object as a map of raw value text; anything but an object gives null."""
    return F.when(is_json_object(extra), F.from_json(extra, EXTRA_SCHEMA))


def flatten_properties(events: DataFrame) -> DataFrame:
    """One column per property, geometry as text, extras ``k`` (double) and ``note`` promoted.

    A non-null extra ``id`` replaces the feature id.
    """
    extra = parse_extra(F.col("extra"))
    return events.select(
        F.coalesce(extra["id"], F.col("feature_id")).alias("id"),
        geometry_text(F.col("geometry")).alias("geometry"),
        *[prop(n).alias(n) for n in PROPERTY_FIELDS],
        extra["k"].try_cast("double").alias("k"),
        extra["note"].alias("note"),
        "fetched_at")


def stringify_geometry(events: DataFrame) -> DataFrame:
    return events.select("feature_id", "fetched_at",
                         geometry_text(F.col("geometry")).alias("geometry_text"))


def filter_time_window(events: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Deliveries with start <= time <= end (both bounds included)."""
    return events.filter(prop("time").between(F.lit(start_ms), F.lit(end_ms)))


def filter_min_magnitude(events: DataFrame, threshold: float = 2.5) -> DataFrame:
    return events.filter(prop("mag") >= F.lit(threshold))


def add_time_partitions(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(keyed rows, rejects): rows without a time are rejected, never given the current hour."""
    has_time = prop("time").isNotNull()
    keyed = events.filter(has_time).select(
        "feature_id", prop("time").alias("time"), *hour_key_columns(prop("time")))
    rejects = events.filter(~has_time).select(
        "feature_id", "fetched_at",
        F.when(F.col("properties").isNull(), F.lit("no_properties"))
        .otherwise(F.lit("no_time")).alias("reason"))
    return keyed, rejects


def stamp_extracted_at(df: DataFrame, now_ms: int) -> DataFrame:
    """Stamp every row with one UTC extraction time, 'YYYY-MM-DDTHH:MM:SS'."""
    return df.withColumn("extracted_at", utc_text(F.lit(now_ms)))


def drop_null_rows(events: DataFrame) -> DataFrame:
    """Drop deliveries whose geometry, properties (all fields) and extra are all null."""
    props_null = ~F.greatest(*[prop(n).isNotNull() for n in PROPERTY_FIELDS])
    no_data = F.col("geometry").isNull() & props_null & F.col("extra").isNull()
    return events.filter(~no_data)


def quarantine_reasons(events: DataFrame) -> DataFrame:
    """Label every delivery with the first reason it cannot be loaded (null when loadable)."""
    extra = F.col("extra")
    bad_extra = extra.isNotNull() & parse_extra(extra).isNull()
    reason = (F.when(F.col("properties").isNull(), F.lit("no_properties"))
              .when(prop("time").isNull(), F.lit("no_time"))
              .when(bad_extra, F.lit("bad_extra")))
    return events.withColumn("reason", reason).withColumn("quarantined", F.col("reason").isNotNull())


def lag_ms() -> Column:
    return epoch_ms(F.col("fetched_at")) - prop("time")


def late_arrivals(events: DataFrame, min_lag_ms: int = MS_PER_DAY) -> DataFrame:
    """Deliveries landing more than ``min_lag_ms`` after the event, with the hour they rewrite."""
    return (events.filter(prop("time").isNotNull())
            .select("feature_id", prop("time").alias("time"), "fetched_at",
                    lag_ms().alias("lag_ms"), hour_path(prop("time")).alias("event_hour"))
            .filter(F.col("lag_ms") > F.lit(min_lag_ms)))


def slice_boundary_dedupe(events: DataFrame) -> DataFrame:
    """Give each row the one hourly slice that owns it: [hour, hour + 1h), the last slice closed.

    Rows exactly on an hour belong to the slice starting there, so two inclusive slices that
    both return them load them once.
    """
    t = prop("time")
    return (events.filter(t.isNotNull())
            .select("feature_id", t.alias("time"), floor_to(t, MS_PER_HOUR).alias("slice_start"),
                    (F.pmod(t, F.lit(MS_PER_HOUR)) == 0).alias("on_boundary")))


def touched_partitions(events: DataFrame) -> DataFrame:
    """Distinct hour partitions of the rows with a time (partial aggregation before the shuffle)."""
    return events.filter(prop("time").isNotNull()).select(*hour_key_columns(prop("time"))).distinct()


def events_since_mark(events: DataFrame, mark: int) -> DataFrame:
    return (events.filter(prop("time") > F.lit(mark))
            .select("feature_id", prop("time").alias("time"), prop("updated").alias("updated"),
                    "fetched_at"))


def first_run_slice(events: DataFrame, end_ms: int, lookback_ms: int = 24 * MS_PER_HOUR,
                    min_magnitude: float = 2.5) -> DataFrame:
    """The rows a first run requests: [end - lookback, end], magnitude at least the minimum."""
    win = filter_time_window(events, end_ms - lookback_ms, end_ms)
    return (filter_min_magnitude(win, min_magnitude)
            .select("feature_id", prop("time").alias("time"), prop("mag").alias("mag"),
                    prop("net").alias("net"), *hour_key_columns(prop("time"))))


def partition_freshness(events: DataFrame, late_after_ms: int = 24 * MS_PER_HOUR) -> DataFrame:
    """Per hour partition: rows, first and last arrival, rows landing after hour end + 24 h."""
    t = prop("time")
    hour_end = floor_to(t, MS_PER_HOUR) + F.lit(MS_PER_HOUR)
    late = epoch_ms(F.col("fetched_at")) > hour_end + F.lit(late_after_ms)
    return (events.filter(t.isNotNull())
            .select(*hour_key_columns(t), "fetched_at", late.alias("late"))
            .groupBy("partition_year", "partition_month", "partition_day", "partition_hour")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"),
                 F.count(F.when(F.col("late"), 1)).alias("late_rows")))


def feed_gap_hours(events: DataFrame) -> DataFrame:
    """Hours between the first and last event hour that hold no event."""
    present = events.filter(prop("time").isNotNull()).select(
        floor_to(prop("time"), MS_PER_HOUR).alias("hour_start")).distinct()
    lo, hi = present.agg(F.min("hour_start"), F.max("hour_start")).first()
    every = events.sparkSession.range(lo or 0, 0 if hi is None else hi + 1, MS_PER_HOUR)
    return every.withColumnRenamed("id", "hour_start").join(present, "hour_start", "left_anti")

"""Tell main earthquakes from their foreshocks and aftershocks by windows in space and time.

Every earthquake reaches around its epicentre and its time, the farther the larger it is. One that
a larger earthquake reaches belongs to it; of several, to the largest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timekeys import MS_PER_DAY
from .components import stored
from .duplicates import distance_km, on_earth, space_time

LEAST_MAG = 2.5

#: Cells in which events meet. The many small earthquakes reach into few of them; the large ones,
#: which reach into many, are rare.
CELL_KM, CELL_MS = 100.0, 30 * MS_PER_DAY


def reach_km(mag: Column) -> Column:
    return F.pow(F.lit(10.0), 0.1238 * mag + 0.983)


def reach_days(mag: Column) -> Column:
    """Days before and after the event."""
    return F.pow(F.lit(10.0), F.when(mag >= 6.5, 0.032 * mag + 2.7389).otherwise(0.5409 * mag - 0.547))


def mainshock_catalog(events: DataFrame) -> DataFrame:
    """Per earthquake of magnitude 2.5 or more with a place on Earth: feature_id, parent_id (the
    largest of the larger ones that reach it), role ('mainshock' without a parent, otherwise
    'foreshock' or 'aftershock') and followers (how many have it as their parent)."""
    mag, axes = F.col("mag"), space_time()
    quakes = events.where((F.col("type") == "earthquake") & (mag >= LEAST_MAG) & (mag < float("inf")) & on_earth() & F.col("event_time").isNotNull())
    quakes = quakes.select("feature_id", "mag", "longitude", "latitude", *[c.alias(axis) for axis, c in axes.items()])
    # Numbered from the largest on: greater magnitude, then earlier time, then smaller id. Parents
    # are chosen by number, which needs no sorting of all pairs that meet.
    quakes = stored(quakes.orderBy(F.desc("mag"), "t", "feature_id").withColumn("number", F.monotonically_increasing_id()), "numbered-quakes")
    size = {axis: CELL_MS if axis == "t" else CELL_KM for axis in axes}
    reach = {axis: reach_days(mag) * MS_PER_DAY if axis == "t" else reach_km(mag) * 1.001 for axis in axes}
    # Cells that share a number by chance only make more events meet.
    cell = F.xxhash64(*[f"cell_{axis}" for axis in axes]).alias("cell")

    places = quakes.drop("feature_id")
    held = places.select("*", *[F.floor(F.col(axis) / size[axis]).alias(f"cell_{axis}") for axis in axes]).select("*", cell)
    reaching = places
    for axis in axes:
        ends = [F.floor((F.col(axis) + sign * reach[axis]) / size[axis]) for sign in (-1, 1)]
        reaching = reaching.withColumn(f"cell_{axis}", F.explode(F.sequence(*ends)))
    reaching = reaching.select(cell, *[F.col(c).alias(f"p_{c}") for c in ("number", "mag", "longitude", "latitude", "t")])
    far = distance_km(F.col("longitude"), F.col("latitude"), F.col("p_longitude"), F.col("p_latitude"))
    reached = (F.col("p_number") < F.col("number")) & (F.abs(F.col("t") - F.col("p_t")) / MS_PER_DAY <= reach_days(F.col("p_mag"))) & (far <= reach_km(F.col("p_mag")))
    # Every event reaches into many cells: far too many rows to send to all tasks.
    parents = stored(held.join(reaching.hint("merge"), "cell").where(reached).groupBy("number").agg(F.min("p_number").alias("parent")), "parents")

    followers = parents.groupBy(F.col("parent").alias("number")).agg(F.count(F.lit(1)).alias("followers"))
    named = quakes.select(F.col("number").alias("parent"), F.col("feature_id").alias("parent_id"), F.col("t").alias("parent_t"))
    role = F.when(F.col("parent").isNull(), "mainshock").when(F.col("t") < F.col("parent_t"), "foreshock").otherwise("aftershock")
    return quakes.join(parents, "number", "left").join(named, "parent", "left").join(followers, "number", "left").select(
        "feature_id", "parent_id", role.alias("role"), F.coalesce("followers", F.lit(0)).cast("long").alias("followers"))

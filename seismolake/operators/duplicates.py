"""Earthquakes that stand in the catalog under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timekeys import epoch_ms
from .components import connected_components

EARTH_KM = 6371.0

#: Events of one quake are at most so far apart.
NEAR_KM, NEAR_MS = 50.0, 10_000

#: Width of a cell, in multiples of these distances. Wider cells hold more pairs to check;
#: narrower ones make more events reach into several cells.
CELL = 10


def distance_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Great-circle distance of two places in degrees, exact for near ones too."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def space_time() -> dict[str, Column]:
    """Place and time of an event on four axes: a point in space in km, so that neither the date
    line nor the poles are special, and epoch ms."""
    lon, lat = F.radians("longitude"), F.radians("latitude")
    return {"x": F.cos(lat) * F.cos(lon) * EARTH_KM, "y": F.cos(lat) * F.sin(lon) * EARTH_KM, "z": F.sin(lat) * EARTH_KM, "t": epoch_ms("event_time")}


def on_earth() -> Column:
    return F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)


def near_pairs(events: DataFrame, near_km: float = NEAR_KM, near_ms: int = NEAR_MS) -> DataFrame:
    """(a, b) for all pairs of events, a before b, that are near in place and time.

    Space and time are cut into cells. Each event lies in one cell and looks for partners in all
    that its surroundings reach into, two on average, so every pair meets exactly once.
    """
    place = space_time()
    near = {axis: near_ms if axis == "t" else near_km * 1.001 for axis in place}
    points = events.select("feature_id", "longitude", "latitude", *[c.alias(axis) for axis, c in place.items()])
    cell = lambda axis, offset: F.floor((F.col(axis) + offset) / (CELL * near[axis]))
    held = points.select(*[F.col(c).alias(f"{c}_b") for c in ("feature_id", "longitude", "latitude", "t")], *[cell(axis, 0).alias(f"cell_{axis}") for axis in place])
    looking = points
    for axis in place:
        looking = looking.withColumn(f"cell_{axis}", F.explode(F.sequence(cell(axis, -near[axis]), cell(axis, near[axis]))))
    close = (F.col("feature_id") < F.col("feature_id_b")) & (F.abs(F.col("t") - F.col("t_b")) <= near_ms)
    apart = distance_km(F.col("longitude"), F.col("latitude"), F.col("longitude_b"), F.col("latitude_b"))
    return looking.join(held, [f"cell_{axis}" for axis in place]).where(close & (apart <= near_km)).select(F.col("feature_id").alias("a"), F.col("feature_id_b").alias("b"))


def duplicate_quakes(events: DataFrame) -> DataFrame:
    """Per event that shares its quake with another: feature_id, quake_id (the smallest id of the
    quake), its number of events and of networks. Events that are near each other are one quake,
    however long the chain; those without a place on Earth take no part."""
    placed = events.where(on_earth() & F.col("event_time").isNotNull())
    quakes = connected_components(near_pairs(placed)).withColumnsRenamed({"node": "feature_id", "component_id": "quake_id"})
    members = quakes.join(placed.select("feature_id", "net"), "feature_id")
    sizes = members.groupBy("quake_id").agg(F.count(F.lit(1)).alias("events"), F.countDistinct("net").alias("networks"))
    return quakes.join(sizes, "quake_id").select("feature_id", "quake_id", "events", "networks")

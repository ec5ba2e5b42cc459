"""Bursts of earthquakes per network, found on the stream of deliveries.

A burst is a longest run of one network's event times in which neighbours are at most an hour
apart, with at least two different events. Deliveries arrive in order of landing and count if they
land within a day of their event. So once the stream has come to a certain time, no run that ended
more than a day and an hour before can grow: it is written, once, and leaves the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timekeys import MS_PER_DAY, MS_PER_HOUR, epoch_ms, floor_div
from ..operators.events import lag_ms, prop
from ..plans.lake import Lake
from ..sinks.fs import path_exists
from .loads import QUAKE_EVENTS_SCHEMA, _run, _stream

BURSTS = "net string, start_time bigint, end_time bigint, events bigint, max_mag double"

#: What is kept between micro-batches. One more row, without a network, tells in ``time`` how far
#: the stream has come.
STATE = "net string, time bigint, feature_id string, mag double, epoch bigint"


def quiet_runs(rows: DataFrame, gap_ms: int = MS_PER_HOUR) -> DataFrame:
    """``rows`` (net, time, ...) with ``run``, which numbers the runs of each network.

    Times in one stretch of ``gap_ms`` can't be in two runs. So stretches are summed up first, and
    only their first and last times are put in order, a few per day for any number of events.
    """
    stretch = floor_div("time", gap_ms)
    ends = rows.groupBy("net", stretch.alias("stretch")).agg(F.min("time").alias("first"), F.max("time").alias("last"))
    in_order = Window.partitionBy("net").orderBy("stretch")
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_ms, F.lit(True)).cast("int")
    ends = ends.withColumn("opens", opens).select("net", "stretch", F.sum("opens").over(in_order).alias("run"))
    return rows.withColumn("stretch", stretch).join(ends, ["net", "stretch"]).drop("stretch")


def quake_bursts(numbered: DataFrame) -> DataFrame:
    """The bursts among numbered runs."""
    runs = numbered.groupBy("net", "run").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.countDistinct("feature_id").alias("events"), F.max("mag").alias("max_mag"))
    return runs.where("events > 1").drop("run")


def _state(spark: SparkSession, path: str, epoch: int) -> DataFrame:
    """What the micro-batch ``epoch`` left; nothing before the first."""
    folder = f"{path}-{epoch % 2}"
    rows = spark.read.schema(STATE).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], STATE)
    return rows.where(F.col("epoch") == epoch)


def stream_quake_bursts(spark: SparkSession, source: str, lake: Lake, min_mag: float = 2.5, files_per_trigger: int | None = 1,
                        table: str = "quake_bursts", glob: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(bursts, late deliveries) of the stream so far; runs that could still grow are included as
    they stand.

    Each micro-batch reads what the one before it left and overwrites what it writes itself, so
    that repeating it after a stop neither loses nor repeats a burst. Two folders take turns in
    holding the state.
    """
    path, state, late = lake.table(table), lake.table(f"_state/{table}"), lake.table(f"{table}_late")

    def apply(batch: DataFrame, epoch: int) -> None:
        counts = prop("net").isNotNull() & prop("time").isNotNull() & (prop("mag") >= min_mag) & (prop("mag") < float("inf"))
        before = _state(spark, state, epoch - 1)
        clock = before.where("net is null").agg(F.max("time")).first()[0]
        # In a stream that is in order the second never happens; it keeps repeated files out.
        too_late = (lag_ms() > MS_PER_DAY) | (prop("time") < F.lit((clock or 0) - MS_PER_DAY))
        rows = batch.where(counts).select(prop("net").alias("net"), prop("time").alias("time"), "feature_id", prop("mag").alias("mag"), "fetched_at", too_late.alias("late"))
        rows.where("late").drop("late").write.mode("overwrite").parquet(f"{late}/epoch={epoch}")
        came = [clock, batch.agg(F.max(epoch_ms("fetched_at"))).first()[0]]
        now = max((c for c in came if c is not None), default=0)
        known = before.where("net is not null").drop("epoch").unionByName(rows.where("not late").drop("late", "fetched_at"))
        known = quiet_runs(known.groupBy("net", "time", "feature_id").agg(F.max("mag").alias("mag")))
        ended = known.groupBy("net", "run").agg((F.max("time") < now - MS_PER_DAY - MS_PER_HOUR).alias("ended"))
        stage = lake.staging(f"{table}-{epoch}")
        known.join(ended, ["net", "run"]).write.parquet(stage)
        known = spark.read.parquet(stage)
        quake_bursts(known.where("ended")).write.mode("overwrite").parquet(f"{path}/epoch={epoch}")
        mark = spark.createDataFrame([(None, now, None, None)], "net string, time bigint, feature_id string, mag double")
        left = known.where("not ended").select(mark.columns).unionByName(mark).withColumn("epoch", F.lit(epoch).cast("long"))
        left.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{state}-{epoch % 2}")

    _run(_stream(spark, source, QUAKE_EVENTS_SCHEMA, files_per_trigger, glob).writeStream.foreachBatch(apply), lake.table(f"_checkpoints/{table}"))
    last = max(_state_epoch(spark, f"{state}-{n}") for n in (0, 1))
    still_open = quake_bursts(quiet_runs(_state(spark, state, last).where("net is not null")))
    written = spark.read.schema(BURSTS).parquet(path).select("net", "start_time", "end_time", "events", "max_mag")
    deliveries = spark.read.schema("net string, time bigint, feature_id string, mag double, fetched_at timestamp").parquet(late)
    return written.unionByName(still_open), deliveries.drop("epoch")


def _state_epoch(spark: SparkSession, folder: str) -> int:
    return spark.read.schema(STATE).parquet(folder).agg(F.max("epoch")).first()[0] if path_exists(spark, folder) else -1

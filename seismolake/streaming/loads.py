"""Streaming loads and running counts over landed deliveries and feed answers.

Every query reads Parquet files with a declared schema, runs with ``availableNow`` so a
backlog drains in bounded micro-batches, and keeps a checkpoint, so a restart resumes after
the last committed micro-batch. Writes inside ``foreachBatch`` are idempotent upserts or
per-epoch overwrites, so a micro-batch replayed after a crash changes nothing.
"""

from __future__ import annotations

from ..functions.schemas import ddl
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.timekeys import KEYS, MS_PER_HOUR, epoch_ms, floor_to
from ..operators.events import prop
from ..plans.incremental import EVENTS_SCHEMA, stage_answers
from ..plans.lake import Lake
from ..plans.state import mark_value, offer_mark
from ..sinks.tables import read_table
from ..sinks.upsert import upsert_latest
from ..sources.feed import EVENT_COLUMNS, load_batches, validate_responses

QUAKE_EVENTS_SCHEMA = ddl(
    "feature_id string, geometry struct<type:string,coordinates:array<double>>, "
    "properties struct<time:bigint,updated:bigint,mag:double,mag_type:string,place:string,"
    "type:string,status:string,net:string,code:string,sources:string,felt:int,sig:int,"
    "tsunami:int,alert:string>, extra string, fetched_at timestamp")

FEED_RESPONSES_SCHEMA = ddl(
    "request_id bigint, entity string, requested_at timestamp, window_start string, "
    "window_end string, min_magnitude double, order_by string, row_limit int, status int, "
    "content_type string, body string, error string, elapsed_ms int")


def _stream(spark: SparkSession, source: str, schema: StructType, files_per_trigger: int | None,
            glob: str | None = None):
    """Parquet files of folder ``source`` (only names matching ``glob`` when given) as a stream;
    without ``files_per_trigger`` all that has landed is one micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# --- events table from the feed answers -------------------------------------------------

STREAM_EVENTS_SCHEMA = StructType(EVENTS_SCHEMA.fields[:12] + ddl(
    "src_requested_at timestamp, src_request_id bigint, src_rank int").fields
    + EVENTS_SCHEMA.fields[12:])
STREAM_ORDER = ["src_requested_at", "src_request_id", "src_rank"]


def event_stream_load(spark: SparkSession, source: str, lake: Lake, entity: str = "events",
                      table: str = "stream_events", files_per_trigger: int | None = 1,
                      glob: str | None = None) -> DataFrame:
    """Keep an hour-partitioned table with the newest delivered row of every event id.

    The newest row of an id comes from the last answer (requested_at, request_id) holding it;
    within one answer the first occurrence wins. Features without a time are quarantined per
    micro-batch; the mark advances after each committed micro-batch.
    """
    path = lake.table(table)

    def apply(batch: DataFrame, epoch: int) -> None:
        stage = lake.staging(f"{table}-{epoch}")
        answers = stage_answers(spark, batch, f"{stage}/answers")
        rows, rejects = load_batches(answers)
        rows.write.parquet(f"{stage}/rows")
        rows = spark.read.parquet(f"{stage}/rows")
        rejects.write.mode("overwrite").parquet(f"{lake.rejects(table)}/epoch={epoch}")
        versioned = rows.select(*EVENT_COLUMNS, F.col("requested_at").alias("src_requested_at"),
                                F.col("request_id").alias("src_request_id"),
                                (-F.col("position")).alias("src_rank"))
        upsert_latest(spark, versioned, path, "id", STREAM_ORDER, KEYS, STREAM_EVENTS_SCHEMA,
                      f"{stage}/merged")
        top = rows.agg(F.max("time"), F.max("request_id")).first()
        held = mark_value(spark, lake.marks, table)
        if top[0] is not None and (held is None or top[0] > held):
            offer_mark(spark, lake.marks, table, top[0], top[1])

    src = _stream(spark, source, FEED_RESPONSES_SCHEMA, files_per_trigger, glob)
    _run(src.filter(F.col("entity") == entity).writeStream.foreachBatch(apply),
         lake.table(f"_checkpoints/{table}"))
    return read_table(spark, path, EVENTS_SCHEMA)


# --- newest revision per event from the deliveries --------------------------------------

REVISION_SCHEMA = ddl(
    "feature_id string, o_updated bigint, o_fetched timestamp, time bigint, updated bigint, "
    "mag double, status string, net string, bucket string")
REVISION_ORDER = ["o_updated", "o_fetched"]


def stream_latest_revision(spark: SparkSession, source: str, lake: Lake, buckets: int = 16,
                           table: str = "latest_revision", files_per_trigger: int | None = 1,
                           glob: str | None = None) -> DataFrame:
    """Upsert each delivery into a table keyed by feature_id, hash-bucketed into partitions.

    A delivery replaces the stored row when its updated is greater (a null updated never
    replaces a known one); for equal updated the later landing wins.
    """
    path = lake.table(table)

    def apply(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(
            "feature_id", F.coalesce(prop("updated"), F.lit(-(2 ** 63))).alias("o_updated"),
            F.col("fetched_at").alias("o_fetched"), prop("time").alias("time"),
            prop("updated").alias("updated"), prop("mag").alias("mag"),
            prop("status").alias("status"), prop("net").alias("net"),
            F.pmod(F.xxhash64("feature_id"), F.lit(buckets)).cast("string").alias("bucket"))
        upsert_latest(spark, rows, path, "feature_id", REVISION_ORDER, ["bucket"],
                      REVISION_SCHEMA, lake.staging(f"{table}-{epoch}"))

    _run(_stream(spark, source, QUAKE_EVENTS_SCHEMA, files_per_trigger, glob)
         .writeStream.foreachBatch(apply),
         lake.table(f"_checkpoints/{table}"))
    return read_table(spark, path, REVISION_SCHEMA).select(
        "feature_id", "time", "updated", "mag", "status", "net")


# --- alerts -------------------------------------------------------------------------------

def stream_significant_alerts(spark: SparkSession, source: str, lake: Lake, least: float = 4.5,
                              files_per_trigger: int | None = 1, table: str = "significant_alerts",
                              glob: str | None = None) -> DataFrame:
    """One alert per event, at its first delivery of magnitude ``least`` or more that is not
    deleted; of deliveries landed together the greatest magnitude, then time, counts.

    The stream's state holds one alert per event. Each micro-batch writes the alerts it touched
    to a folder of its own, which a replay after a stop overwrites, so none is lost or doubled.
    """
    time, mag = prop("time"), prop("mag")
    significant = (mag >= least) & ~F.isnan(mag) & ~prop("status").eqNullSafe("deleted")
    # Negated values put the greatest first, and a missing time last.
    alert = F.struct("fetched_at", (-mag).alias("order_mag"),
                     F.coalesce(-time, F.lit(2 ** 63 - 1)).alias("order_time"), time.alias("time"), mag.alias("mag"))
    first = F.min("alert").alias("alert")
    alerts = (_stream(spark, source, QUAKE_EVENTS_SCHEMA, files_per_trigger, glob)
              .filter(significant).select("feature_id", alert.alias("alert"))
              .groupBy("feature_id").agg(first))
    path = lake.table(table)

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")

    _run(alerts.writeStream.outputMode("update").foreachBatch(write), lake.table(f"_checkpoints/{table}"))
    written = spark.read.schema(alerts.schema).parquet(path).groupBy("feature_id").agg(first)
    return written.select("feature_id", F.col("alert.fetched_at").alias("alerted_at"), "alert.time", "alert.mag",
                          (epoch_ms("alert.fetched_at") - F.col("alert.time")).alias("delay_ms"))


# --- running counts -------------------------------------------------------------------------

def _overwrite_each_epoch(path: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def stream_hourly_counts(spark: SparkSession, source: str, lake: Lake,
                         too_late_ms: int = 48 * MS_PER_HOUR, files_per_trigger: int | None = 1,
                         table: str = "hourly_counts",
                         glob: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Deliveries per event hour on the stream; rows landing too late go to a late output.

    A row is too late when it lands more than ``too_late_ms`` after its hour ends. Counts are
    a checkpointed streaming aggregation (state: one row per hour); late rows go to a file
    sink, which commits exactly once per micro-batch.
    """
    t = prop("time")
    keyed = (_stream(spark, source, QUAKE_EVENTS_SCHEMA, files_per_trigger, glob)
             .filter(t.isNotNull())
             .select("feature_id", "fetched_at", t.alias("time"),
                     floor_to(t, MS_PER_HOUR).alias("hour_start")))
    late = epoch_ms("fetched_at") > F.col("hour_start") + F.lit(MS_PER_HOUR + too_late_ms)
    late_path, counts_path = lake.table(f"{table}_late"), lake.table(table)
    _run(keyed.filter(late).writeStream.format("parquet").option("path", late_path),
         lake.table(f"_checkpoints/{table}_late"))
    counts = keyed.filter(~late).groupBy("hour_start").agg(F.count(F.lit(1)).alias("rows"))
    _run(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each_epoch(counts_path)),
         lake.table(f"_checkpoints/{table}"))
    return (spark.read.schema("hour_start bigint, rows bigint").parquet(counts_path),
            spark.read.schema("feature_id string, fetched_at timestamp, time bigint, "
                              "hour_start bigint").parquet(late_path))


def stream_response_status_counts(spark: SparkSession, source: str, lake: Lake,
                                  files_per_trigger: int | None = 1,
                                  table: str = "response_status_counts",
                                  glob: str | None = None) -> DataFrame:
    """Running counts of answer outcomes per UTC day and entity."""
    from ..functions.timekeys import utc_date

    v = validate_responses(_stream(spark, source, FEED_RESPONSES_SCHEMA, files_per_trigger, glob))
    counts = (v.select(utc_date(epoch_ms("requested_at")).alias("day"), "entity", "outcome")
              .groupBy("day", "entity", "outcome").agg(F.count(F.lit(1)).alias("responses")))
    path = lake.table(table)
    _run(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each_epoch(path)),
         lake.table(f"_checkpoints/{table}"))
    return spark.read.schema("day date, entity string, outcome string, responses bigint").parquet(path)

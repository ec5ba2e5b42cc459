"""Incremental event loads into the hour-partitioned events table.

A load takes the feed answers not yet committed, in run order (requested_at, request_id).
Each run's batch replaces exactly the hours it touches, so the table after a sequence of
runs holds, for every hour, the rows of the last run that touched it. The load computes that
end state for all pending runs in one distributed pass (the last writer per hour is a tiny
grouped max, joined back), writes it with one dynamic partition overwrite, then saves the new
mark and at last the run rows, which commit it. A crash before that makes the next load redo
the same runs, which rewrites the same hours with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.schemas import ddl
from ..functions.timekeys import KEYS, MS_PER_HOUR, MS_PER_SECOND, floor_to, hour_key_columns
from ..operators.events import first_run_slice, prop
from ..operators.profiles import null_columns_per_batch
from ..sinks.fs import path_exists
from ..sinks.tables import read_table, replace_partitions
from ..sources.feed import EVENT_COLUMNS, load_batches, validate_responses
from .lake import Lake
from .runs import append_runs, read_runs
from .state import mark_value, offer_mark, offer_marks

EVENTS_SCHEMA = ddl(
    "id string, geometry string, time bigint, updated bigint, mag double, mag_type string, "
    "place string, type string, status string, net string, k double, extracted_at string, "
    "partition_year string, partition_month string, partition_day string, partition_hour string")


class LoadInterrupted(RuntimeError):
    """Raised by a test hook to stop a load between its write and its commit."""


def extract_events(responses: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(rows, statuses, rejects, dropped) for every response of the feed.

    rows: one per feature of each ok response with request_id, position, the event columns,
    hour keys and extracted_at (the run's window_end); statuses: outcome and reason per
    response; rejects: features without a time; dropped: (request_id, column_name) for each
    event column that is null in every row of that response's batch. The events table
    declares every column, so a column dropped from one batch reads as null for its rows,
    exactly as if it had been written null; the load therefore writes the rows as they are.
    """
    return extract_batches(validate_responses(responses))


def extract_batches(v: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """``extract_events`` for answers that are validated and parsed already."""
    rows, rejects = load_batches(v)
    statuses = v.select("request_id", "entity", "requested_at", "outcome", "reason", "features")
    data_cols = [c for c in EVENT_COLUMNS if c not in KEYS and c != "extracted_at"]
    dropped = null_columns_per_batch(rows, "request_id", data_cols)
    return rows, statuses, rejects, dropped


def stage_answers(spark: SparkSession, responses: DataFrame, path: str) -> DataFrame:
    """Validate and parse the answers once, write them, and read them back.

    Every later step (feature rows, rejects, run statuses) reads the parsed features from
    this table instead of parsing the bodies again; the write also cuts the lineage.
    """
    v = validate_responses(responses).select(
        "request_id", "entity", "requested_at", "window_end", "outcome", "reason", "features",
        F.struct(F.col("parsed.features").alias("features")).alias("parsed"))
    v.write.parquet(path)
    return spark.read.parquet(path)


HOUR_WRITERS = "requested_at timestamp, request_id long, " + ", ".join(f"{k} string" for k in KEYS)


def _hour_writers(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """Which run last wrote each stored hour, as logged by earlier loads."""
    path = lake.writers(table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], HOUR_WRITERS)
    return spark.read.schema(HOUR_WRITERS).parquet(path)


def last_writers(rows: DataFrame, stored: DataFrame, keys=KEYS) -> DataFrame:
    """Per touched hour the last run (greatest requested_at, request_id) of ``rows``, without
    the hours that a later run has written already: an answer that lands late never replaces
    newer rows."""
    order = F.max(F.struct("requested_at", "request_id"))
    new = rows.groupBy(*keys).agg(order.alias("w"))
    old = stored.groupBy(*keys).agg(order.alias("held"))
    return (new.join(old, list(keys), "left").filter(F.col("held").isNull() | (F.col("w") >= F.col("held")))
            .select("w.requested_at", "w.request_id", *keys))


def incremental_load(spark: SparkSession, responses: DataFrame, lake: Lake,
                     entity: str = "events", table: str = "events", max_runs: int | None = None,
                     after_write: Callable[[], None] | None = None,
                     before_commit: Callable[[], None] | None = None) -> dict:
    """Apply every pending run of ``entity`` (or the first ``max_runs``) to the events table.

    Returns counts of runs, loaded rows and run outcomes. Empty and failed runs are logged and change
    neither the table nor the mark; features without a time go to the rejects table.
    """
    pending = responses.filter(F.col("entity") == entity)
    done = read_runs(spark, lake.runs).filter((F.col("entity") == entity) & F.col("request_id").isNotNull())
    pending = pending.join(done.select("request_id"), "request_id", "left_anti")
    if max_runs is not None:
        first = pending.select("request_id", "requested_at").orderBy("requested_at", "request_id").limit(max_runs)
        pending = pending.join(first.select("request_id"), "request_id", "left_semi")

    stage = lake.staging("events-batch")
    answers = stage_answers(spark, pending, f"{stage}/answers")
    rows, rejects = load_batches(answers)
    rows.write.parquet(f"{stage}/rows")
    staged = spark.read.parquet(f"{stage}/rows")
    staged_status = answers.select("request_id", "entity", "requested_at", "outcome", "reason")
    if staged_status.isEmpty():
        return {"runs": 0, "rows": 0, "outcomes": {}}

    # One folder per run: a repeated run replaces its own rejects.
    (rejects.withColumn("run", F.col("request_id")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(lake.rejects(table)))
    last_writers(staged, _hour_writers(spark, lake, table)).write.parquet(f"{stage}/writers")
    writers = spark.read.schema(HOUR_WRITERS).parquet(f"{stage}/writers")
    final = staged.join(writers, [*KEYS, "request_id"], "left_semi").select(*EVENT_COLUMNS)
    replace_partitions(spark, final, lake.table(table))
    writers.coalesce(1).write.mode("append").parquet(lake.writers(table))
    if after_write is not None:
        after_write()

    per_run = staged.groupBy("request_id").agg(F.count(F.lit(1)).alias("rows_loaded"))
    run_rows = (staged_status.join(per_run, "request_id", "left")
                .select(F.col("request_id").alias("run_id"), "entity",
                        F.lit("incremental").alias("operation"),
                        F.col("outcome").alias("status"),
                        F.when(F.col("outcome") == "ok", F.col("rows_loaded")).alias("rows_loaded"),
                        F.col("reason").alias("error"), F.col("requested_at").alias("order_at"),
                        "request_id"))
    top = staged.agg(F.max("time").alias("m"), F.max("request_id").alias("r"),
                     F.count(F.lit(1)).alias("n")).first()
    # The mark only rises, so saving it first is safe to repeat; the run rows commit the load.
    held = mark_value(spark, lake.marks, entity)
    if top["m"] is not None and (held is None or top["m"] > held):
        offer_mark(spark, lake.marks, entity, top["m"], top["r"])
    if before_commit is not None:
        before_commit()
    append_runs(spark, lake.runs, run_rows)
    outcomes = {r["outcome"]: r["count"] for r in staged_status.groupBy("outcome").count().collect()}
    return {"runs": sum(outcomes.values()), "rows": top["n"], "outcomes": outcomes}


def read_events(spark: SparkSession, lake: Lake, table: str = "events") -> DataFrame:
    return read_table(spark, lake.table(table), EVENTS_SCHEMA)


# --- backfill --------------------------------------------------------------------------------

BACKFILL_SCHEMA = ddl(
    "id string, time bigint, mag double, net string, status string, partition_year string, "
    "partition_month string, partition_day string, partition_hour string")


def latest_deliveries(events: DataFrame) -> DataFrame:
    """Per feature_id with a time: its latest delivery (updated, nulls last; then fetched_at)."""
    order = [F.coalesce(prop("updated"), F.lit(-(2 ** 63))).alias("u"), F.col("fetched_at")]
    best = F.max(F.struct(*order, prop("time").alias("time"), prop("mag").alias("mag"),
                          prop("net").alias("net"), prop("status").alias("status")))
    return (events.filter(prop("time").isNotNull()).groupBy("feature_id").agg(best.alias("b"))
            .select(F.col("feature_id").alias("id"), "b.time", "b.mag", "b.net", "b.status"))


def event_history_backfill(spark: SparkSession, events: DataFrame, lake: Lake,
                           slices_per_write: int = 744, table: str = "history",
                           stop_after_writes: int | None = None) -> DataFrame:
    """Backfill hour slices from the first to the last event hour, resuming after the mark.

    Slice h holds rows with h <= time < h + 1h. Consecutive slices are written together
    (``slices_per_write`` hours per dynamic overwrite, each hour still replaced on its own);
    after each write the mark advances slice by slice to the end of the last one.
    """
    stage = lake.staging("history")
    # In order of time, so that each write reads only the files its slices lie in.
    (latest_deliveries(events).select("*", *hour_key_columns("time"))
     .repartitionByRange("time").sortWithinPartitions("time").write.parquet(stage))
    staged = spark.read.parquet(stage)
    span = staged.agg(F.min("time").alias("lo"), F.max("time").alias("hi")).first()
    if span["lo"] is None:
        return read_table(spark, lake.table(table), BACKFILL_SCHEMA)
    first_hour = span["lo"] - span["lo"] % MS_PER_HOUR
    end = span["hi"] - span["hi"] % MS_PER_HOUR + MS_PER_HOUR
    mark = mark_value(spark, lake.marks, table)
    start = max(first_hour, mark) if mark else first_hour
    writes = 0
    while start < end:
        stop = min(start + slices_per_write * MS_PER_HOUR, end)
        chunk = staged.filter((F.col("time") >= start) & (F.col("time") < stop))
        replace_partitions(spark, chunk.select(*BACKFILL_SCHEMA.fieldNames()), lake.table(table))
        offer_marks(spark, lake.marks, table,
                    [(end_of_slice, writes) for end_of_slice in range(start - start % MS_PER_HOUR + MS_PER_HOUR, stop + 1, MS_PER_HOUR)])
        start, writes = stop, writes + 1
        if stop_after_writes is not None and writes >= stop_after_writes:
            break
    return read_table(spark, lake.table(table), BACKFILL_SCHEMA)


# --- resume analysis -------------------------------------------------------------------------

def resume_gap_loss(events: DataFrame, run1_end_ms: int, lookback_ms: int = 24 * MS_PER_HOUR,
                    min_magnitude: float = 2.5) -> DataFrame:
    """Rows of run 1 that a second-aligned resume deletes with the mark's hour and never re-fetches.

    Run 1 loads [end - lookback, end]; its mark M is the largest loaded time. Resuming at M
    truncated to the second while replacing M's whole hour drops rows with
    hour(M) <= time < second(M).
    """
    run1 = first_run_slice(events, run1_end_ms, lookback_ms, min_magnitude)
    m = run1.agg(F.max("time")).scalar()
    lost = run1.filter((F.col("time") >= floor_to(m, MS_PER_HOUR)) &
                       (F.col("time") < floor_to(m, MS_PER_SECOND)))
    return lost.select("feature_id", "time", m.alias("mark"))

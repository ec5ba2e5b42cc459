"""Which ingest run landed each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timekeys import MS_PER_DAY, epoch_ms
from .lake import Lake
from .runlog import RUN_COLUMNS

TABLE = "delivery_runs"


def logged_runs(runs: DataFrame, entity: str = "events") -> DataFrame:
    """(run_id, started_at, logged_rows) of each run of ``entity``; repeated log rows count once."""
    rows = runs.where(F.col("entity") == entity).select(*RUN_COLUMNS).distinct()
    return rows.groupBy("run_id").agg(F.min("started_at").alias("started_at"), F.sum("rows_loaded").alias("logged_rows"))


def deliveries_by_run(deliveries: DataFrame, runs: DataFrame) -> DataFrame:
    """``deliveries`` with the ``run_id`` of the last run that had started when they landed, null
    before the first. Of runs that started together the greatest id counts.

    A run's time lasts until the next one starts. Runs and deliveries meet by day, so a long
    history spreads over all tasks, and no delivery meets more than the runs of its day.
    """
    day = lambda c: F.floor(epoch_ms(c) / MS_PER_DAY)
    starts = runs.groupBy("started_at").agg(F.max("run_id").alias("run_id"))
    # One row per run of the log, in order.
    starts = starts.withColumn("ended_at", F.lead("started_at").over(Window.orderBy("started_at")))
    latest = F.lit(deliveries.agg(F.max(day("fetched_at"))).first()[0]).cast("long")
    last_day = F.least(F.coalesce(day("ended_at"), latest), latest)
    spans = starts.where(day("started_at") <= last_day).withColumn("day", F.explode(F.sequence(day("started_at"), last_day)))
    there = (day("fetched_at") == F.col("day")) & (F.col("fetched_at") >= F.col("started_at")) & (F.col("ended_at").isNull() | (F.col("fetched_at") < F.col("ended_at")))
    return deliveries.join(spans, there, "left").select(*deliveries.columns, "run_id")


def run_delivery_audit(spark: SparkSession, deliveries: DataFrame, runs: DataFrame, lake: Lake) -> DataFrame:
    """Store the run of every delivery (table ``delivery_runs``) and compare each run's log with
    what arrived: deliveries, distinct events and logged rows. Deliveries from before the first
    run share a row without a run."""
    runs = logged_runs(runs)
    deliveries_by_run(deliveries.select("feature_id", "fetched_at"), runs).write.parquet(lake.table(TABLE))
    landed = spark.read.parquet(lake.table(TABLE)).groupBy("run_id").agg(F.count(F.lit(1)).alias("deliveries"), F.countDistinct("feature_id").alias("events"))
    none = F.lit(0).cast("long")
    return runs.join(landed, "run_id", "full").select(
        "run_id", "started_at", F.coalesce("deliveries", none).alias("deliveries"), F.coalesce("events", none).alias("events"), "logged_rows")

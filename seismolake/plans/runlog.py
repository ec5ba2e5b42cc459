"""Reports over the run log: per-run outcome, failure groups, per-table history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timekeys import epoch_ms

RUN_COLUMNS = ["run_id", "entity", "operation", "status", "rows_loaded", "error", "started_at",
               "finished_at"]


def _failing():
    return (F.col("status") == "failed") | ((F.col("status") == "empty") & (F.col("operation") == "full"))


def ingest_run_report(runs: DataFrame) -> DataFrame:
    """One row per run: ok, failed entities (sorted), entity count, start, elapsed, rows."""
    r = runs.select(*RUN_COLUMNS).distinct()
    return (r.groupBy("run_id")
            .agg((F.count(F.when(_failing(), 1)) == 0).alias("ok"),
                 F.array_sort(F.collect_set(F.when(_failing(), F.col("entity")))).alias("failed_entities"),
                 F.countDistinct("entity").cast("int").alias("entities"),
                 F.min("started_at").alias("started_at"),
                 F.max("finished_at").alias("last_finished"),
                 F.sum("rows_loaded").alias("rows_loaded"))
            .select("run_id", "ok", "failed_entities", "entities", "started_at",
                    (epoch_ms("last_finished") - epoch_ms("started_at")).alias("elapsed_ms"),
                    "rows_loaded"))


def run_failure_summary(runs: DataFrame) -> DataFrame:
    r = runs.filter(F.col("status") == "failed").select(*RUN_COLUMNS).distinct()
    return (r.groupBy("entity", "error")
            .agg(F.countDistinct("run_id").alias("failures"),
                 F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"),
                 F.max("started_at").alias("last_started_at")))


def table_summary(runs: DataFrame) -> DataFrame:
    """Per table: successful loads, version (loads - 1), last run, its operation and status."""
    r = runs.select(*RUN_COLUMNS).distinct()
    severity = (F.when(F.col("status") == "failed", 2).when(F.col("status") == "empty", 1)
                .otherwise(0))
    last = F.max(F.struct(F.col("run_id"), severity.alias("sev"), F.col("operation"),
                          F.col("status")))
    last_ok = F.max(F.when(F.col("status") == "ok", F.struct(F.col("run_id"), F.col("rows_loaded"))))
    return (r.groupBy("entity")
            .agg(F.countDistinct(F.when(F.col("status") == "ok", F.col("run_id"))).alias("ok_loads"),
                 last.alias("last"), last_ok.alias("last_ok"))
            .select("entity", "ok_loads", (F.col("ok_loads") - 1).alias("version"),
                    F.col("last.run_id").alias("last_run_id"),
                    F.col("last.operation").alias("last_operation"),
                    F.col("last.status").alias("last_status"),
                    F.col("last_ok.rows_loaded").alias("last_rows")))

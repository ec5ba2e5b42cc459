"""The lake's own run log: one row per attempted load, appended after the load's write."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.fs import path_exists

RUN_SCHEMA = ("run_id long, entity string, operation string, status string, rows_loaded long, "
              "error string, order_at timestamp, request_id long, written_at timestamp")


def append_runs(spark: SparkSession, runs_path: str, rows: DataFrame) -> None:
    """Append run rows (any subset of the run columns; the rest are null)."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    cols = [f.split(" ")[0] for f in RUN_SCHEMA.split(", ")]
    have = set(rows.columns)
    typed = {f.split(" ")[0]: f.split(" ")[1] for f in RUN_SCHEMA.split(", ")}
    out = rows.select(*[(F.col(c) if c in have else
                         (F.lit(now) if c == "written_at" else F.lit(None))).cast(typed[c]).alias(c)
                        for c in cols])
    out.coalesce(1).write.mode("append").parquet(runs_path)


def read_runs(spark: SparkSession, runs_path: str) -> DataFrame:
    if not path_exists(spark, runs_path):
        return spark.createDataFrame([], RUN_SCHEMA)
    return spark.read.schema(RUN_SCHEMA).parquet(runs_path)

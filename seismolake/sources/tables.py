"""Named input tables under a lake root, one Parquet dataset each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("quake_events", "feed_responses", "lookup_responses", "load_runs", "ingest_marks")


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def quake_events(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "quake_events")


def feed_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "feed_responses")


def lookup_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "lookup_responses")


def load_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "load_runs")


def ingest_marks(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "ingest_marks")

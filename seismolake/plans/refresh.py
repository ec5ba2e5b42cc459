"""Full refresh of the two XML lookup lists, and diffs between their snapshots.

Each list table is overwritten (rows and schema) from the newest successful answer. When the
newest answer fails, the table keeps its rows; one list failing never stops the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sinks.tables import describe_table, overwrite_table, read_table
from ..sources.lookups import LIST_TAGS, extract_elements, validate_lookups
from ..functions.timekeys import timestamp_text
from .lake import Lake
from .runs import append_runs

NAME_COLUMN = {"catalogs": "catalog_name", "contributors": "contributor_name"}
# Only the contributors table carries the extraction stamp.
STAMPED = {"contributors"}


def _latest_attempt(lookups: DataFrame, entity: str) -> DataFrame:
    v = validate_lookups(lookups.filter(F.col("entity") == entity))
    return v.orderBy(F.desc("requested_at"), F.desc("request_id")).limit(1)


def list_rows(elements: DataFrame, entity: str) -> DataFrame:
    stamp = timestamp_text("requested_at") if entity in STAMPED else F.lit(None).cast("string")
    return elements.select("request_id", "position", F.col("name").alias(NAME_COLUMN[entity]),
                           stamp.alias("extracted_at"))


def refresh_list(spark: SparkSession, lookups: DataFrame, lake: Lake, entity: str,
                 run_id: int | None = None, latest_only: bool = False) -> dict:
    """Refresh one list table; returns its outcome ('ok' or 'failed') and element count.

    When the latest answer failed, the newest successful one before it is used, or, with
    ``latest_only``, none.
    """
    try:
        attempt = _latest_attempt(lookups, entity).first()
        elements, _ = extract_elements(lookups, entity)
        newest = elements.agg(F.max(F.struct("requested_at", "request_id")).alias("k")).first()["k"]
        path = lake.table(entity)
        ok = attempt is not None and attempt["outcome"] == "ok"
        if newest is not None and (ok or not latest_only):
            current = describe_table(spark, path)
            stored = read_table(spark, path).select("request_id").limit(1).collect() if current else []
            if not stored or stored[0]["request_id"] != newest["request_id"]:
                rows = list_rows(elements.filter(F.col("request_id") == newest["request_id"]), entity)
                overwrite_table(spark, rows, path)
        out = {"entity": entity, "outcome": "ok" if ok else "failed",
               "rows": attempt["elements"] if ok else None,
               "error": None if ok else (attempt["reason"] if attempt else "no_response")}
    except Exception as exc:  # a broken list must not stop the other loads
        out = {"entity": entity, "outcome": "failed", "rows": None, "error": str(exc)[:500]}
    append_runs(spark, lake.runs, spark.createDataFrame(
        [(run_id, entity, "full", out["outcome"], out["rows"], out["error"])],
        "run_id long, entity string, operation string, status string, rows_loaded long, "
        "error string"))
    return out


def read_lists(spark: SparkSession, lake: Lake) -> DataFrame:
    """Both list tables as (entity, position, name, extracted_at)."""
    parts = []
    for entity in LIST_TAGS:
        t = read_table(spark, lake.table(entity))
        if not t.columns:
            continue
        parts.append(t.select(F.lit(entity).alias("entity"), F.col("position").cast("int"),
                              F.col(NAME_COLUMN[entity]).alias("name"), "extracted_at"))
    if not parts:
        return spark.createDataFrame([], "entity string, position int, name string, extracted_at string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lookup_full_refresh(spark: SparkSession, lookups: DataFrame, lake: Lake) -> DataFrame:
    for entity in LIST_TAGS:
        refresh_list(spark, lookups, lake, entity)
    return read_lists(spark, lake)


def snapshot_diff(lookups: DataFrame, entity: str) -> DataFrame:
    """Names added and removed between consecutive successful snapshots of one list."""
    elements, _ = extract_elements(lookups, entity)
    names = elements.filter(F.col("name").isNotNull()).select("request_id", "name").distinct()
    snaps = elements.select("request_id", "requested_at").distinct()
    # One row per successful answer of one list: a single ordered partition is small.
    w = Window.orderBy("requested_at", "request_id")
    pairs = (snaps.withColumn("previous_request_id", F.lag("request_id").over(w))
             .filter(F.col("previous_request_id").isNotNull())
             .select("request_id", "previous_request_id"))
    cur = pairs.join(names, "request_id")
    prev = pairs.join(names.withColumnRenamed("request_id", "previous_request_id"),
                      "previous_request_id")
    added = cur.join(prev, ["request_id", "previous_request_id", "name"], "left_anti") \
        .withColumn("change", F.lit("added"))
    removed = prev.join(cur, ["request_id", "previous_request_id", "name"], "left_anti") \
        .withColumn("change", F.lit("removed"))
    return added.unionByName(removed).select(
        "request_id", "previous_request_id", F.col("name").alias(NAME_COLUMN[entity]), "change")

"""One whole ingest run: both lookup lists, then the event feed, then the overall outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .incremental import incremental_load, read_events
from .lake import Lake
from .refresh import refresh_list
from .runs import append_runs

ENTRY_SCHEMA = "entity string, outcome string, rows bigint, run_ok boolean"


def ingest_entry_run(spark: SparkSession, lookups: DataFrame, responses: DataFrame,
                     lake: Lake) -> tuple[DataFrame, bool]:
    """Refresh catalogs, then contributors, then load events; a failure never stops the rest.
    A list whose latest answer failed keeps its table."""
    outcomes = [refresh_list(spark, lookups, lake, entity, latest_only=True) for entity in ("catalogs", "contributors")]
    try:
        loaded = incremental_load(spark, responses, lake)["outcomes"]
        # Only answers of this run that brought rows count.
        ok = loaded.get("ok", 0) > 0
        outcomes.append({"entity": "events", "outcome": "ok" if ok else "failed",
                         "rows": read_events(spark, lake).count(),
                         "error": None if ok else "no successful answer"})
    except Exception as exc:  # recorded as this entity's failure; the other loads already ran
        outcomes.append({"entity": "events", "outcome": "failed", "rows": None, "error": str(exc)[:500]})
    run_ok = all(o["outcome"] == "ok" for o in outcomes)
    rows = [(o["entity"], o["outcome"], o["rows"], run_ok) for o in outcomes]
    append_runs(spark, lake.runs, spark.createDataFrame(
        [(o["entity"], "run", o["outcome"], o["rows"], o["error"]) for o in outcomes],
        "entity string, operation string, status string, rows_loaded long, error string"))
    return spark.createDataFrame(rows, ENTRY_SCHEMA), run_ok

"""What each run of the incremental load changed in the events table.

A run replaces whole hours. So every row enters the table with the run that wrote it and leaves it
with the next run that writes its hour. Entries and exits of equal rows in one run cancel out;
what is left is the change, found for all runs at once instead of comparing table by table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timekeys import KEYS
from ..sinks.tables import overwrite_table, read_table
from ..sources.feed import EVENT_COLUMNS, RUN_ORDER, load_batches
from .incremental import stage_answers
from .lake import Lake

#: The columns that make two rows equal; the time of extraction doesn't.
CONTENT = [c for c in EVENT_COLUMNS if c != "extracted_at"]

TABLE = "event_changes"


def changed_rows(rows: DataFrame) -> DataFrame:
    """The rows that each run added (``copies`` above 0) or removed (below 0)."""
    rows = rows.withColumn("geometry", F.coalesce(F.to_json(F.try_parse_json("geometry")), "geometry"))  # keys in one order
    run = F.struct(*RUN_ORDER)
    writers = rows.select(*KEYS, *RUN_ORDER).distinct()
    writers = writers.withColumn("next", F.lead(run).over(Window.partitionBy(*KEYS).orderBy(*RUN_ORDER)))
    moves = F.array_compact(F.array(F.struct(run.alias("run"), F.lit(1).alias("copies")), F.when(F.col("next").isNotNull(), F.struct(F.col("next").alias("run"), F.lit(-1).alias("copies")))))
    moved = rows.join(writers, [*KEYS, *RUN_ORDER]).select(*CONTENT, F.inline(moves))
    return moved.groupBy("run", *CONTENT).agg(F.sum("copies").alias("copies")).where("copies <> 0").select("run.*", "copies", *CONTENT)


def load_change_feed(spark: SparkSession, responses: DataFrame, lake: Lake, entity: str = "events") -> DataFrame:
    """Store the rows that each run added and removed (table ``event_changes``), and sum them up
    by run and event: whether it was inserted, changed or removed, and its rows before and after."""
    stage = lake.staging("change-feed")
    rows, _ = load_batches(stage_answers(spark, responses.where(F.col("entity") == entity), f"{stage}/answers"))
    rows.write.parquet(f"{stage}/rows")
    overwrite_table(spark, changed_rows(spark.read.parquet(f"{stage}/rows")), lake.table(TABLE))
    changes = read_table(spark, lake.table(TABLE)).groupBy(*RUN_ORDER, "id").agg(F.sum("copies").alias("more"))
    so_far = Window.partitionBy("id").orderBy(*RUN_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    changes = changes.withColumn("rows_after", F.sum("more").over(so_far)).withColumn("rows_before", F.col("rows_after") - F.col("more"))
    change = F.when(F.col("rows_before") == 0, "inserted").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return changes.select("request_id", "id", change.alias("change"), "rows_before", "rows_after")

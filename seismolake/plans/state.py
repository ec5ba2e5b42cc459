"""High-water marks: fold offered marks into current ones, plan request windows and slices.

Marks live in an append-only table (entity, incremental_column, last_value, run_id,
written_at). Saving a mark appends one row, so other entities' marks are never touched, and
the current mark is a grouped max, so a lower or null offer can never lower it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timekeys import MS_PER_HOUR, MS_PER_SECOND, floor_to, utc_text

MARK_SCHEMA = ("entity string, incremental_column string, last_value bigint, run_id bigint, "
               "written_at timestamp")


def _dedup(marks: DataFrame) -> DataFrame:
    return marks.select("entity", "incremental_column", "last_value", "run_id", "written_at").distinct()


def advance_state(marks: DataFrame) -> DataFrame:
    """Per entity: the current mark, the run that first set it, and how many offers raised it."""
    m = _dedup(marks)
    w = Window.partitionBy("entity").orderBy("written_at", "run_id").rowsBetween(
        Window.unboundedPreceding, -1)
    held = F.coalesce(F.max(F.col("last_value")).over(w), F.lit(0))
    offers = m.withColumn("raised", F.col("last_value") > F.greatest(held, F.lit(0)))
    first_at = F.min_by(F.col("run_id"), F.struct("written_at", "run_id"))
    current = offers.groupBy("entity").agg(
        F.coalesce(F.max("last_value"), F.lit(0)).alias("last_value"),
        F.count(F.when(F.col("raised"), 1)).alias("updates"))
    setters = (offers.join(current.select("entity", F.col("last_value").alias("cur")), "entity")
               .filter((F.col("last_value") == F.col("cur")) & (F.col("cur") > 0))
               .groupBy("entity").agg(first_at.alias("set_by_run")))
    return current.join(setters, "entity", "left").select(
        "entity", "last_value", "set_by_run", "updates")


def current_marks(marks: DataFrame) -> DataFrame:
    """entity -> last_value (largest positive offer), null when no offer is above 0."""
    return marks.groupBy("entity").agg(
        F.max(F.when(F.col("last_value") > 0, F.col("last_value"))).alias("last_value"))


def offer_mark(spark: SparkSession, state_path: str, entity: str, value: int | None,
               run_id: int, column: str = "time") -> None:
    """Append one offered mark; readers fold with ``current_marks``."""
    offer_marks(spark, state_path, entity, [(value, run_id)], column)


def offer_marks(spark: SparkSession, state_path: str, entity: str,
                marks: list[tuple[int | None, int]], column: str = "time") -> None:
    """Append offered marks, given as (value, run_id), in one write."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    (spark.createDataFrame([(entity, column, value, run_id, now) for value, run_id in marks], MARK_SCHEMA)
     .coalesce(1).write.mode("append").parquet(state_path))


def read_marks(spark: SparkSession, state_path: str) -> DataFrame:
    from ..sinks.fs import path_exists

    if not path_exists(spark, state_path):
        return spark.createDataFrame([], MARK_SCHEMA)
    return spark.read.schema(MARK_SCHEMA).parquet(state_path)


def mark_value(spark: SparkSession, state_path: str, entity: str) -> int | None:
    row = current_marks(read_marks(spark, state_path).filter(F.col("entity") == entity)).first()
    return None if row is None else row["last_value"]


def plan_window(marks: DataFrame, now_ms: int, lookback_ms: int = 24 * MS_PER_HOUR,
                align: str = "hour") -> DataFrame:
    """Per entity: current mark and the next window [start, now] as UTC text.

    With no mark the window starts ``lookback`` before now. With a mark it starts at the mark
    floored to its hour (``align='hour'``), so a whole-hour replacement re-fetches every row of
    that hour; ``align='second'`` resumes at the mark's second instead.
    """
    cur = current_marks(marks)
    unit = MS_PER_HOUR if align == "hour" else MS_PER_SECOND
    end_ms = now_ms - now_ms % MS_PER_SECOND
    start = F.when(F.col("last_value").isNull(), F.lit(now_ms - lookback_ms)) \
        .otherwise(floor_to(F.col("last_value"), unit))
    start = floor_to(start, MS_PER_SECOND)
    return cur.select("entity", "last_value", start.alias("start_ms"),
                      F.lit(end_ms).alias("end_ms"))


def window_text(plan: DataFrame) -> DataFrame:
    return plan.select("entity", "last_value", utc_text("start_ms").alias("window_start"),
                       utc_text("end_ms").alias("window_end"))


def plan_hourly_slices(plan: DataFrame) -> DataFrame:
    """Cut each window at every whole UTC hour strictly inside it; seq from 0.

    A window with no whole hour inside (including one whose saved mark lies beyond ``now``)
    is a single slice from its start to its end.
    """
    first_cut = floor_to(F.col("start_ms"), MS_PER_HOUR) + F.lit(MS_PER_HOUR)
    last_cut = floor_to(F.col("end_ms") - F.lit(1), MS_PER_HOUR)
    cuts = F.when(first_cut <= last_cut, F.sequence(first_cut, last_cut, F.lit(MS_PER_HOUR))) \
        .otherwise(F.array().cast("array<bigint>"))
    bounds = F.concat(F.array(F.col("start_ms")), cuts, F.array(F.col("end_ms")))
    with_bounds = plan.select("entity", bounds.alias("b"))
    slices = with_bounds.select("entity", F.size("b").alias("n"),
                                F.posexplode(F.slice("b", 1, F.size("b") - 1)).alias("seq", "lo"),
                                "b")
    return slices.select(
        "entity", F.col("seq").cast("int").alias("seq"), "lo",
        F.element_at("b", F.col("seq") + 2).alias("hi"),
        (F.col("seq") == F.col("n") - 2).alias("last_slice"))


def slice_text(slices: DataFrame) -> DataFrame:
    return slices.select("entity", "seq", utc_text("lo").alias("slice_start"),
                         utc_text("hi").alias("slice_end"), "last_slice")


# Smallest magnitude asked for, by feed; the others use the default.
MIN_MAGNITUDE, MIN_MAGNITUDES = 2.5, {"events_significant": 4.5}
ROW_LIMIT = 20_000


def plan_requests(slices: DataFrame) -> DataFrame:
    """One feed request per slice, and one request for each lookup list."""
    least = F.lit(MIN_MAGNITUDE)
    for entity, magnitude in MIN_MAGNITUDES.items():
        least = F.when(F.col("entity") == entity, F.lit(magnitude)).otherwise(least)
    feed = slices.select(
        "entity", "seq", F.lit("query").alias("endpoint"), F.lit("geojson").alias("format"),
        F.col("slice_start").alias("starttime"), F.col("slice_end").alias("endtime"),
        least.alias("minmagnitude"), F.lit("time").alias("orderby"), F.lit(ROW_LIMIT).alias("limit"))
    lists = slices.sparkSession.createDataFrame(
        [(e, 0, e, None, None, None, None, None, None) for e in ("catalogs", "contributors")],
        "entity string, seq int, endpoint string, format string, starttime string, endtime string, "
        "minmagnitude double, orderby string, limit int")
    return feed.unionByName(lists)


def mark_regressions(marks: DataFrame) -> DataFrame:
    """Offers that were null, zero or below the mark already held, which must not lower it."""
    m = _dedup(marks)
    w = Window.partitionBy("entity").orderBy("written_at", "run_id").rowsBetween(
        Window.unboundedPreceding, -1)
    held = F.max(F.when(F.col("last_value") > 0, F.col("last_value"))).over(w)
    kind = (F.when(F.col("last_value").isNull(), F.lit("null"))
            .when(F.col("last_value") == 0, F.lit("zero"))
            .when(F.col("last_value") < F.col("held"), F.lit("lower")))
    return (m.withColumn("held", held).withColumn("kind", kind)
            .filter(F.col("kind").isNotNull())
            .select("entity", "run_id", "written_at", F.col("last_value").alias("offered"),
                    "held", "kind"))

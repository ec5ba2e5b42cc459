"""Which times the feed's successful requests covered, which none ever did, and which events are
missing from answers that covered them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timekeys import MS_PER_DAY, utc_text
from ..sources.feed import feature_rows, validate_responses

_DAY = MS_PER_DAY // 1000


def _seconds(text: str) -> Column:
    return F.unix_seconds(F.try_to_timestamp(F.concat(text, F.lit("Z"))))


def _by_day(spans: DataFrame) -> DataFrame:
    """Rows with the span (start, end), once for each UTC day that it reaches into, cut to it."""
    first, last = F.floor(F.col("start") / _DAY), F.floor((F.col("end") - 1) / _DAY)
    days = spans.filter("start < end").withColumn("day", F.explode(F.sequence(first, last)))
    return (days.withColumn("part_start", F.greatest("start", F.col("day") * _DAY))
            .withColumn("part_end", F.least("end", (F.col("day") + 1) * _DAY)))


def uncovered_windows(responses: DataFrame) -> DataFrame:
    """One row per longest stretch of an entity's requested span that no loadable or empty
    answer covers, with the number of failed requests that reach into it.

    Equal windows are combined first, and gaps are found day by day, so a busy feed spreads
    over all tasks; only the gaps themselves are then joined over midnight.
    """
    windows = (validate_responses(responses)
               .select("entity", _seconds("window_start").alias("start"), _seconds("window_end").alias("end"),
                       (F.col("outcome") == "failed").alias("failed"))
               .filter("start <= end")
               .groupBy("entity", "start", "end", "failed").agg(F.count(F.lit(1)).alias("requests")))
    span = windows.groupBy("entity").agg(F.min("start").alias("start"), F.max("end").alias("end"))

    # A mark without length at the end of each day of the span closes the day's last gap.
    days = _by_day(span).select("entity", "day", F.col("part_start").alias("opens"), F.col("part_end").alias("closes"))
    covered = _by_day(windows.filter("not failed")).select("entity", "day", "part_start", "part_end")
    marks = days.select("entity", "day", F.col("closes").alias("part_start"), F.col("closes").alias("part_end"))
    before = Window.partitionBy("entity", "day").orderBy("part_start", "part_end").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (covered.unionByName(marks)
            .withColumn("reached", F.max("part_end").over(before))
            .join(days, ["entity", "day"])
            .select("entity", F.coalesce("reached", "opens").alias("start"), F.col("part_start").alias("end"))
            .filter("start < end"))

    in_order = Window.partitionBy("entity").orderBy("start")
    opens = F.coalesce(F.col("start") > F.lag("end").over(in_order), F.lit(True))
    gaps = (gaps.withColumn("opens", opens.cast("int"))
            .withColumn("gap", F.sum("opens").over(in_order))
            .groupBy("entity", "gap").agg(F.min("start").alias("start"), F.max("end").alias("end")))

    failed = _by_day(windows.filter("failed")).select(
        "entity", "day", F.col("part_start").alias("f_start"), F.col("part_end").alias("f_end"),
        F.struct("start", "end").alias("window"), "requests")
    hits = (_by_day(gaps).join(failed, ["entity", "day"])
            .filter("part_start < f_end and f_start < part_end")
            .select("entity", "gap", "window", "requests").distinct()
            .groupBy("entity", "gap").agg(F.sum("requests").alias("failed_requests")))
    text = lambda c: utc_text(F.col(c) * 1000)
    return gaps.join(hits, ["entity", "gap"], "left").select(
        "entity", text("start").alias("gap_start"), text("end").alias("gap_end"),
        (F.col("end") - F.col("start")).alias("seconds"),
        F.coalesce("failed_requests", F.lit(0)).cast("long").alias("failed_requests"))


#: Blocks of time have 1, _FAN, _FAN**2, ... half seconds, on so many levels.
_FAN, _LEVELS = 16, 5


def _blocks(level: int, numbers: Column) -> Column:
    return F.transform(numbers, lambda number: F.struct(F.lit(level).alias("level"), number.alias("number")))


def _blocks_of(half_second: Column) -> Column:
    """The blocks that hold a half second, one of each level."""
    return F.concat(*[_blocks(level, F.array(F.floor(half_second / _FAN**level))) for level in range(_LEVELS)])


def _fewest_blocks(first: Column, last: Column) -> Column:
    """The blocks that together are all half seconds from ``first`` to ``last``, each once."""
    between = lambda a, b: F.when(a < b, F.sequence(a, b - 1)).otherwise(F.array().cast("array<bigint>"))
    inner = lambda level: (F.ceil(first / _FAN**level), F.floor((last + 1) / _FAN**level))
    parts = []
    for level in range(_LEVELS):
        start, end = inner(level)
        numbers = between(start, end)
        if level < _LEVELS - 1:  # what larger blocks cover is left to them
            upper, lower = inner(level + 1)
            numbers = F.when(upper < lower, F.concat(between(start, upper * _FAN), between(lower * _FAN, end))).otherwise(numbers)
        parts.append(_blocks(level, numbers))
    return F.concat(*parts)


def vanished_events(responses: DataFrame) -> DataFrame:
    """Events that the feed once returned and a later usable answer of the same entity lacks,
    though its window and least magnitude cover them: entity, id, time, mag, last_seen and
    first_missed (the requests that held the event last and lacked it first).

    A window is cut into few blocks of time, and an event lies in one block of each size. In a
    block, events and windows are put in the order of asking, where each event finds the next
    window. So no event meets all windows of its day, however many there are. An event that comes
    back counts as present, since only answers after its last sighting matter.
    """
    usable = validate_responses(responses).filter(F.col("outcome").isin("ok", "empty"))
    order = F.struct("requested_at", "request_id")
    # Of an event listed twice in one answer the first entry counts.
    seen = (feature_rows(usable).filter("id is not null").groupBy("entity", "id")
            .agg(F.max(F.struct(order.alias("seen"), (-F.col("position")).alias("first"), "time", "mag")).alias("last"))
            .select("entity", "id", "last.seen", "last.time", "last.mag").filter("time is not null and mag is not null"))
    # Windows begin and end at full seconds; a time between two lies in the half second after the first.
    half_second = 2 * F.floor(F.col("time") / 1000) + (F.pmod("time", F.lit(1000)) > 0).cast("int")
    # Requests use few least magnitudes. An event looks for windows of each that it reaches.
    least = responses.groupBy("entity").agg(F.collect_set("min_magnitude").alias("least"))
    looking = (seen.join(F.broadcast(least), "entity")
               .withColumn("least", F.explode(F.filter("least", lambda m: m <= F.col("mag"))))
               .withColumn("block", F.explode(_blocks_of(half_second)))
               .select("entity", "least", "block", F.col("seen").alias("at"), F.struct("id", "time", "mag").alias("event")))
    windows = (usable.select("entity", F.col("min_magnitude").alias("least"), order.alias("at"), _seconds("window_start").alias("start"), _seconds("window_end").alias("end"))
               .filter("start <= end").withColumn("block", F.explode(_fewest_blocks(2 * F.col("start"), 2 * F.col("end"))))
               .select("entity", "least", "block", "at", F.lit(None).cast(looking.schema["event"].dataType).alias("event")))
    # From the last request back; an event comes before the window of the answer that held it.
    back = Window.partitionBy("entity", "least", "block").orderBy(F.desc("at"), F.col("event").isNull())
    missed = F.last(F.when(F.col("event").isNull(), F.col("at")), ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0))
    return (looking.unionByName(windows).withColumn("missed", missed).filter("event is not null and missed is not null")
            .groupBy("entity", "event.id").agg(F.min(F.struct("missed", "event", "at")).alias("found"))
            .select("entity", "id", "found.event.time", "found.event.mag", F.col("found.at.request_id").alias("last_seen"), F.col("found.missed.request_id").alias("first_missed")))

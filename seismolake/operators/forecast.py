"""Hourly delivery volume per network: a seasonal profile learned from history, projected ahead.

For each network and hour of day the model is the mean and spread of the hourly delivery
count over the last ``history_days`` days (fewer if the feed is younger), zero-count hours included. Only sparse hourly
counts are aggregated: days without deliveries enter through the day count, so no dense
network x hour grid is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timekeys import MS_PER_DAY, MS_PER_HOUR, epoch_ms, floor_div, floor_to
from .events import prop


def hourly_volume_forecast(events: DataFrame, history_days: int = 28) -> DataFrame:
    """Expected deliveries per network for each hour of the day after the last delivery day.

    Columns: net, hour_start (epoch ms of the forecast hour), expected_rows, low, high
    (mean -/+ two standard deviations, floored at 0), history_days (days the mean is over).
    """
    t = epoch_ms("fetched_at")
    hourly = (events.select(F.coalesce(prop("net"), F.lit("")).alias("net"),
                            floor_to(t, MS_PER_HOUR).alias("h"))
              .groupBy("net", "h").agg(F.count(F.lit(1)).alias("n")))
    last_day = hourly.agg(F.max(floor_to(F.col("h"), MS_PER_DAY))).scalar()
    oldest_day = hourly.agg(F.min(floor_to(F.col("h"), MS_PER_DAY))).scalar()
    first_day = F.greatest(oldest_day, last_day - F.lit((history_days - 1) * MS_PER_DAY))
    days = floor_div(last_day - first_day, MS_PER_DAY) + 1
    recent = hourly.filter(F.col("h") >= first_day)
    prof = (recent.groupBy("net", floor_div(F.pmod("h", F.lit(MS_PER_DAY)), MS_PER_HOUR).alias("hod"))
            .agg(F.sum("n").alias("s"), F.sum(F.col("n") * F.col("n")).alias("ss")))
    d = days.cast("double")
    mean = F.col("s") / d
    sd = F.sqrt(F.greatest(F.col("ss") / d - mean * mean, F.lit(0.0)))
    return prof.select(
        F.when(F.col("net") == "", F.lit(None)).otherwise(F.col("net")).alias("net"),
        (last_day + F.lit(MS_PER_DAY) + F.col("hod") * F.lit(MS_PER_HOUR)).alias("hour_start"),
        mean.alias("expected_rows"), F.greatest(mean - 2 * sd, F.lit(0.0)).alias("low"),
        (mean + 2 * sd).alias("high"), days.cast("int").alias("history_days"))

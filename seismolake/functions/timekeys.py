"""UTC calendar keys from epoch milliseconds, computed with integer arithmetic.

The session time zone never enters: days come from ``date_from_unix_date`` and hours,
minutes and seconds from ``pmod``, so daylight-saving gaps cannot shift a key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

KEYS = ["partition_year", "partition_month", "partition_day", "partition_hour"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, n: int) -> Column:
    """Integer division rounding towards minus infinity."""
    c = _col(c)
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def floor_to(c: Column | str, n: int) -> Column:
    """Round an epoch-ms value down to a multiple of ``n`` ms."""
    c = _col(c)
    return c - F.pmod(c, F.lit(n))


def utc_date(ms: Column | str) -> Column:
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).cast("int"))


def two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def hour_key_columns(ms: Column | str) -> list[Column]:
    """partition_year (plain text) and two-digit partition_month, _day and _hour of a UTC time."""
    ms = _col(ms)
    day = utc_date(ms)
    hour = floor_div(F.pmod(ms, F.lit(MS_PER_DAY)), MS_PER_HOUR)
    return [
        F.year(day).cast("string").alias("partition_year"),
        two_digits(F.month(day)).alias("partition_month"),
        two_digits(F.dayofmonth(day)).alias("partition_day"),
        two_digits(hour).alias("partition_hour"),
    ]


def with_hour_keys(df, ms: Column | str = "time"):
    """Add the four hour keys of ``ms`` to ``df``."""
    return df.select("*", *hour_key_columns(ms))


def utc_text(ms: Column | str) -> Column:
    """'YYYY-MM-DDTHH:MM:SS' of an epoch-ms time, truncated to the second, in UTC."""
    ms = _col(ms)
    of_day = F.pmod(ms, F.lit(MS_PER_DAY))
    return F.concat(
        utc_date(ms).cast("string"), F.lit("T"),
        two_digits(floor_div(of_day, MS_PER_HOUR)), F.lit(":"),
        two_digits(floor_div(F.pmod(of_day, F.lit(MS_PER_HOUR)), MS_PER_MINUTE)), F.lit(":"),
        two_digits(floor_div(F.pmod(of_day, F.lit(MS_PER_MINUTE)), MS_PER_SECOND)),
    )


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp (sub-millisecond digits truncated)."""
    return F.unix_millis(_col(ts))


def timestamp_text(ts: Column | str) -> Column:
    """'YYYY-MM-DDTHH:MM:SS' of a timestamp in UTC, whatever the session zone."""
    return utc_text(epoch_ms(ts))


def hour_path(ms: Column | str) -> Column:
    """'YYYY/MM/DD/HH' of a UTC time, the partition directory an event lands in."""
    return F.concat_ws("/", *hour_key_columns(ms))


def parse_utc_text(text: str) -> int:
    """Epoch ms of an ISO 'YYYY-MM-DDTHH:MM:SS[.fff]' UTC text (driver-side parameter parsing)."""
    import calendar
    from datetime import datetime

    value = datetime.fromisoformat(text.replace("Z", ""))
    return calendar.timegm(value.timetuple()) * 1000 + value.microsecond // 1000

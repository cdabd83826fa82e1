"""Calendars and time grids, and the default reporting range.

Reports must show days and buckets without activity, so they join from a
generated calendar instead of from the data. The calendar size depends only on
the range and the bucket width, never on the number of events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import feed_action_valid, utc_day


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def feed_day_span(feed: DataFrame) -> tuple[dt.date, dt.date]:
    """[first, last + 1 day) over the UTC days of valid feed actions.

    The default range of the range-based reports. One small aggregate whose
    two values come back to the Spark driver.
    """
    row = (feed.filter(feed_action_valid())
           .agg(F.min(utc_day("event_time")).alias("lo"), F.max(utc_day("event_time")).alias("hi"))
           .first())
    if row is None or row["lo"] is None:
        today = dt.date(1970, 1, 1)
        return today, today
    return row["lo"], row["hi"] + dt.timedelta(days=1)


def resolve_range(feed: DataFrame, start=None, end=None) -> tuple[dt.date, dt.date]:
    """Explicit [start, end) days, with missing ends taken from the feed's day span."""
    if start is None or end is None:
        lo, hi = feed_day_span(feed)
        start = lo if start is None else start
        end = hi if end is None else end
    return as_date(start), as_date(end)


def day_calendar(spark: SparkSession, start, end, name: str = "day") -> DataFrame:
    """One row per day of [start, end)."""
    s, e = as_date(start), as_date(end)
    if e <= s:
        return spark.range(0).select(F.lit(None).cast("date").alias(name))
    return spark.range(0, (e - s).days).select(
        F.date_add(F.lit(s), F.col("id").cast("int")).alias(name))


def bucket_grid(spark: SparkSession, start, end, minutes: int, name: str = "bucket") -> DataFrame:
    """Bucket starts of [start, end) at multiples of ``minutes`` from UTC midnight."""
    s = dt.datetime.combine(as_date(start), dt.time())
    e = dt.datetime.combine(as_date(end), dt.time())
    n = int((e - s).total_seconds() // (minutes * 60))
    return spark.range(0, max(n, 0)).select(
        (utc_timestamp(s) + F.make_dt_interval(mins=F.col("id") * minutes)).alias(name))


def utc_timestamp(value):
    """A timestamp literal in UTC; a datetime without a time zone is taken as UTC too."""
    if isinstance(value, dt.datetime):
        value = value.astimezone(dt.timezone.utc) if value.tzinfo else value
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.to_timestamp(F.lit(text))


def bucket_start(ts, minutes: int):
    """Start of the ``minutes``-wide bucket holding ``ts`` (buckets divide a UTC day)."""
    step = minutes * 60
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(step * 1_000_000)) * step)

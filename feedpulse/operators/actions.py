"""The canonical activity sets every report starts from.

Raw feed deliveries carry re-deliveries, resends, bad labels and broken clocks.
``clean_actions`` turns them into one valid row per action; ``unique_messages``
does the same for the messenger log. Both are one shuffle on the id, and Spark's
window group-limit drops most copies before that shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import canonical_os, feed_action_valid, norm_label, utc_day
from feedpulse.operators.calendar import as_date, resolve_range


def first_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the first row of each key under ``order`` (a deterministic dedupe)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def valid_feed_rows(feed: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Valid feed rows, every copy kept, with normalised labels and the event day.

    ``os`` becomes Android/iOS/NULL; ``os_raw`` keeps the delivered text.
    """
    return (feed.filter(feed_action_valid(max_delay_days))
            .withColumn("os_raw", F.col("os"))
            .withColumn("action", norm_label("action"))
            .withColumn("os", canonical_os("os"))
            .withColumn("day", utc_day("event_time")))


def clean_actions(feed: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """One row per action_id: its valid row with the earliest ``received_at``.

    Rows equal in action_id and received_at are identical, so the choice is exact.
    Columns are those of the feed log with ``action`` lower-cased, ``os`` as
    Android/iOS/NULL and ``day`` the UTC date of the event.
    """
    return first_per_key(valid_feed_rows(feed, max_delay_days), ["action_id"],
                         [F.col("received_at")])


def clean_actions_between(feed: DataFrame, start, end, max_delay_days: int = 7) -> DataFrame:
    """``clean_actions`` with an event day in [start, end), without reading the whole log.

    The days' deliveries, found by pushed-down bounds on both times, give the smallest and
    largest action id. All copies of these actions lie between them, on whatever day they
    claim, and since ids rise with time the second scan skips most other row groups.
    """
    lo, hi = (F.lit(as_date(d)).cast("timestamp") for d in (start, end))
    event, arrival = F.col("event_time"), F.col("received_at")
    wanted = feed.filter((event >= lo) & (event < hi) & (arrival >= lo)
                         & (arrival < hi + F.make_dt_interval(days=F.lit(max_delay_days + 1))))
    ids = wanted.agg(F.min("action_id").alias("lo"), F.max("action_id").alias("hi")).first()
    copies = feed.filter(F.col("action_id").between(ids["lo"], ids["hi"]))
    in_days = (F.col("day") >= F.lit(as_date(start))) & (F.col("day") < F.lit(as_date(end)))
    return clean_actions(copies, max_delay_days).filter(in_days)


def actions_in_range(feed: DataFrame, start=None, end=None) -> tuple[DataFrame, dt.date, dt.date]:
    """Clean actions of the days [start, end), and the range; by default all days with activity.

    Without a range nothing can be skipped, so the log is not searched for the range's ids first.
    """
    first, last = resolve_range(feed, start, end)
    return (clean_actions(feed) if start is None and end is None else clean_actions_between(feed, first, last)), first, last


def unique_messages(messages: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per message_id (rows sharing a message_id are copies).

    A hash aggregate over the needed columns, so copies are removed map-side.
    """
    keep = list(cols or messages.columns)
    if "message_id" not in keep:
        keep = ["message_id", *keep]
    return messages.select(*keep).distinct()



def activity_days(feed_rows: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct (user_id, day) with a valid feed action or a sent message."""
    feed_days = feed_rows.select("user_id", "day")
    msg_days = messages.select(F.col("sender_id").alias("user_id"), utc_day("sent_at").alias("day"))
    return feed_days.unionByName(msg_days).distinct()

# DuckDB text of the same sets, used to check the jobs against an independent engine.
CLEAN_ACTIONS_CTE = """
clean AS (
  SELECT action_id, user_id, post_id, lower(trim(action)) AS action, event_time, received_at,
         CASE lower(trim(os)) WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS' END AS os,
         source, app_version, CAST(timezone('UTC', event_time) AS DATE) AS day,
         feed_actions.os AS os_raw
  FROM feed_actions
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    AND lower(trim(action)) IN ('view', 'like')
    AND event_time <= received_at AND event_time >= received_at - INTERVAL 7 DAY
  QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY received_at) = 1
)"""

VALID_ROWS_CTE = """
valid AS (
  SELECT action_id, user_id, post_id, lower(trim(action)) AS action, event_time, received_at,
         os, source, app_version, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM feed_actions
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    AND lower(trim(action)) IN ('view', 'like')
    AND event_time <= received_at AND event_time >= received_at - INTERVAL 7 DAY
)"""

UNIQUE_MESSAGES_CTE = """
msgs AS (
  SELECT DISTINCT message_id, sender_id, receiver_id, sent_at, msg_type, body_len,
         CAST(timezone('UTC', sent_at) AS DATE) AS day
  FROM message_actions
)"""

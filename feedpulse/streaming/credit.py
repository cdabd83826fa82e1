"""Which view led to a like, told while actions stream in.

A like belongs to the latest view of the same post by the same user within the day before it.
Views may arrive after the like, so a like waits until views and likes have both moved on by an
hour; what arrives later than an hour after it happened is left out. Waiting likes and the
views they may need, a day and an hour of them, are all that is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import feed_action_valid, norm_label
from feedpulse.operators.actions import first_per_key
from feedpulse.session import work_dir
from feedpulse.sources.store import read_partitions
from feedpulse.streaming.jobs import read_stream
from feedpulse.streaming.state import run_batches, state_before, store_state

_ACTIONS = "action_id long, user_id long, post_id long, action string, event_time timestamp, received_at timestamp"
_CREDITS = "like_id long, user_id long, post_id long, liked_at timestamp, view_id long, viewed_at timestamp"

#: How long actions may take to arrive, and how old the view of a like may be, in microseconds.
LATE, WINDOW = 3_600_000_000, 24 * 3_600_000_000


def credit_likes(likes: DataFrame, views: DataFrame) -> DataFrame:
    """Each like with its view, or NULLs if it has none."""
    seen = views.select("user_id", "post_id", F.struct(F.col("event_time").alias("viewed_at"), F.col("action_id").alias("view_id")).alias("view"))
    at = F.unix_micros("liked_at") - F.unix_micros("view.viewed_at")
    wanted = likes.select(F.col("action_id").alias("like_id"), "user_id", "post_id", F.col("event_time").alias("liked_at"))
    credited = wanted.join(seen, ["user_id", "post_id"]).where(at.between(0, WINDOW)).groupBy("like_id").agg(F.max("view").alias("view"))
    return wanted.join(credited, "like_id", "left").select("like_id", "user_id", "post_id", "liked_at", "view.view_id", "view.viewed_at")


def credit_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Credit the likes that can no longer change, and keep the rest for the next batch. A repeated batch writes the same again."""
    happened = F.unix_micros("event_time")
    fresh = batch.where(feed_action_valid()).select(
        "action_id", "user_id", "post_id", norm_label("action").alias("action"), "event_time", "received_at")
    known = first_per_key(state_before(batch.sparkSession, f"{out}/state", batch_id, _ACTIONS).unionByName(fresh), ["action_id"], ["received_at"]).persist()
    try:
        newest = known.groupBy("action").agg(F.max(happened).alias("at")).collect()  # views and likes
        closed = min(row["at"] for row in newest) - LATE if len(newest) == 2 else None
        is_like, over = F.col("action") == "like", F.coalesce(happened < F.lit(closed), F.lit(False))
        in_time = known.where(F.unix_micros("received_at") - happened <= LATE)  # late actions only show how far time has moved on
        credit_likes(in_time.where(is_like & over), in_time.where(~is_like)).write.mode("overwrite").parquet(f"{out}/credits/batch={batch_id}")
        gone = F.coalesce(happened < F.lit(closed) - F.when(is_like, 0).otherwise(WINDOW), F.lit(False))
        store_state(known.where(~gone), f"{out}/state", batch_id)
    finally:
        known.unpersist()


def stream_like_credit_job(spark: SparkSession, base: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Append credits for everything that has arrived in ``base`` to ``out``/credits, and return all of them."""
    out = out or work_dir(spark, "stream_like_credit")
    run_batches(read_stream(spark, base, "feed_actions", files_per_batch), f"{out}/_checkpoint", lambda batch, i: credit_batch(batch, i, out))
    return read_partitions(spark, f"{out}/credits", _CREDITS).drop("batch")


#: Likes that have a row in any case, with their views among all actions that are not late.
STREAM_LIKE_CREDIT_SQL = """
WITH v AS (
  SELECT action_id, user_id, post_id, lower(trim(action)) AS action, event_time, received_at FROM feed_actions
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND lower(trim(action)) IN ('view', 'like')
    AND event_time <= received_at AND event_time >= received_at - INTERVAL 7 DAY
  QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY received_at) = 1),
a AS (SELECT * FROM v WHERE received_at <= event_time + INTERVAL 1 HOUR),
n AS (SELECT least(max(event_time) FILTER (WHERE action = 'view'), max(event_time) FILTER (WHERE action = 'like')) - INTERVAL 1 HOUR AS closed FROM v)
SELECT l.action_id AS like_id, l.user_id, l.post_id, l.event_time AS liked_at, w.action_id AS view_id, w.event_time AS viewed_at
FROM a l JOIN n ON l.event_time < closed LEFT JOIN a w ON w.action = 'view' AND w.user_id = l.user_id AND w.post_id = l.post_id
  AND w.event_time <= l.event_time AND w.event_time >= l.event_time - INTERVAL 1 DAY
WHERE l.action = 'like'
QUALIFY row_number() OVER (PARTITION BY l.action_id ORDER BY w.event_time DESC NULLS LAST, w.action_id DESC) = 1
"""

"""A live table of feed sessions that late actions keep correcting.

A session is kept as its span and counts, not as its actions: new actions are sessions of their
own, and sessions at most ``GAP`` apart become one. An action up to a week late so extends a
session or joins two. Sessions that no action can reach any more move to the finished part of
the table, and action ids are remembered as long as a copy could arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import feed_action_valid, norm_label
from feedpulse.operators.actions import first_per_key
from feedpulse.session import work_dir
from feedpulse.sources.store import read_partitions
from feedpulse.streaming.jobs import read_stream
from feedpulse.streaming.state import newest_state, run_batches, state_before, store_state

_SESSIONS = "user_id long, session_start timestamp, session_end timestamp, actions long, views long, likes long"

#: Idle time within a session, and how late an action may be, in microseconds.
GAP, LATEST = 30 * 60_000_000, 7 * 24 * 3_600_000_000


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Join sessions of a user that are at most GAP apart."""
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    in_order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reached = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = sessions.withColumn("_new", F.coalesce((start - reached > GAP).cast("int"), F.lit(1)))
    numbered = apart.withColumn("_number", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "_number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in ("actions", "views", "likes"))).drop("_number")


def session_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Merge one batch of feed rows into the session table. A repeated batch writes the same again."""
    spark, happened = batch.sparkSession, F.unix_micros("event_time")
    ids = state_before(spark, f"{out}/ids", batch_id, "action_id long, event_time timestamp")
    valid = batch.where(feed_action_valid()).select("action_id", "user_id", norm_label("action").alias("action"), "event_time", "received_at")
    new = first_per_key(valid, ["action_id"], ["received_at"]).join(ids, "action_id", "left_anti").persist()
    # Actions of the same half hour are never apart, so even a very busy user has few rows to merge.
    pieces = new.groupBy("user_id", F.floor(happened / GAP).alias("_slot")).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("action") == "view").alias("views"), F.count_if(F.col("action") == "like").alias("likes")).drop("_slot")
    sessions = merge_sessions(state_before(spark, f"{out}/live", batch_id, _SESSIONS).unionByName(pieces)).persist()
    try:
        newest = sessions.agg(F.max(F.unix_micros("session_end"))).first()[0]
        finished = F.coalesce(F.unix_micros("session_end") < F.lit(newest) - LATEST - GAP, F.lit(False))
        sessions.where(finished).write.mode("overwrite").parquet(f"{out}/finished/batch={batch_id}")
        store_state(sessions.where(~finished), f"{out}/live", batch_id)
        known = ids.unionByName(new.select("action_id", "event_time"))
        store_state(known.where(happened >= F.lit(newest) - LATEST), f"{out}/ids", batch_id)
    finally:
        new.unpersist()
        sessions.unpersist()


def current_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The session table as of the last batch; ``is_open`` if the user may still be in the app."""
    live = newest_state(spark, f"{out}/live", _SESSIONS)
    last = live.agg(F.max(F.unix_micros("session_end"))).scalar()
    finished = read_partitions(spark, f"{out}/finished", _SESSIONS).select(live.columns)
    return live.unionByName(finished).withColumn("is_open", F.unix_micros("session_end") >= last - GAP)


def stream_sessions_job(spark: SparkSession, base: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Bring the session table in ``out`` up to date with everything that has arrived in ``base``."""
    out = out or work_dir(spark, "stream_sessions")
    run_batches(read_stream(spark, base, "feed_actions", files_per_batch), f"{out}/_checkpoint", lambda batch, i: session_batch(batch, i, out))
    return current_sessions(spark, out)

"""Structured Streaming jobs over the app's logs.

Sources are tables of Parquet files picked up incrementally (a glob names the
table, be it files or folders of files). Progress lives in a checkpoint folder, so a stopped job resumes
where it left off. Two kinds of job:

* windowed counters: watermark on event time, per-id deduplication bounded by
  the watermark, tumbling windows emitted once in append mode to a file sink;
* idempotent merges: each micro-batch is merged into a stored table with
  ``foreachBatch`` so that replaying a batch after a crash changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import canonical_os, feed_action_valid, norm_label, utc_day
from feedpulse.operators.actions import clean_actions_between, first_per_key
from feedpulse.operators.calendar import as_date, bucket_grid, resolve_range, utc_timestamp
from feedpulse.plans.etl import CLEAN_SCHEMA, FEED_COLUMNS, reject_reason
from feedpulse.plans.profiles import CURRENT_COLUMNS, current_profiles, latest_changes
from feedpulse.session import prepare, small_tasks, work_dir
from feedpulse.sources.store import read_partitions
from feedpulse.sources.tables import SCHEMAS, Tables


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None,
                pattern: str | None = None) -> DataFrame:
    """Stream ``table`` from ``folder``: all that is named ``table*.parquet``, or ``pattern``.

    Each match is a Parquet file or a folder of such files, as Spark writes a table.
    Files are taken oldest first by modification time. Event-time watermarks
    assume files land in the order their rows arrived; a file landing after a
    newer one has its rows behind the watermark, and windows may drop them.
    """
    small_tasks(prepare(spark))
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(os.path.join(folder, pattern or f"{table}*.parquet"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------ feed ingest

def ingest_feed_batch(batch: DataFrame, batch_id: int, target: str, rejects: str,
                      max_delay_days: int = 7) -> None:
    """Merge one micro-batch of raw feed rows into the clean day-partitioned table.

    Valid rows are reduced to one per action_id and only ids not yet stored are
    appended, so a replayed batch adds nothing. Stored ids are looked up between
    the batch's smallest and largest id, whatever their day: ids rise with time,
    so Parquet statistics skip most of the table's history.
    Invalid rows go to the batch's own reject folder, which a replay overwrites.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        marked = batch.withColumn("reason", reject_reason(max_delay_days))
        clean = (first_per_key(marked.filter(F.col("reason").isNull()), ["action_id"], [F.col("received_at")])
                 .select("action_id", "user_id", "post_id", norm_label("action").alias("action"), "event_time",
                         "received_at", canonical_os("os").alias("os"), "source", "app_version",
                         utc_day("event_time").alias("day")))
        span = clean.agg(F.min("action_id").alias("lo"), F.max("action_id").alias("hi")).first()
        if span["lo"] is not None:
            stored = read_partitions(spark, target, CLEAN_SCHEMA).filter(
                F.col("action_id").between(span["lo"], span["hi"])).select("action_id")
            new = clean.join(stored, "action_id", "left_anti")
            new.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(target)
        (marked.filter(F.col("reason").isNotNull()).write.mode("overwrite")
         .parquet(f"{rejects}/batch={batch_id}"))
    finally:
        batch.unpersist()


def stream_ingest_feed(spark: SparkSession, source: str, target: str, checkpoint: str,
                       files_per_batch: int | None = None) -> None:
    """Ingest all feed files currently in ``source`` into ``target`` and stop."""
    stream = read_stream(spark, source, "feed_actions", files_per_batch)
    rejects = f"{target}_rejects"
    q = (stream.writeStream.foreachBatch(lambda df, i: ingest_feed_batch(df, i, target, rejects))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)


def stream_ingest_feed_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "stream_ingest_feed")
    stream_ingest_feed(spark, base, f"{out}/clean", f"{out}/_checkpoint")
    return read_partitions(spark, f"{out}/clean", CLEAN_SCHEMA).select(*FEED_COLUMNS, "day")


# ------------------------------------------------------- windowed counters

def feed_counters(stream: DataFrame, window: str = "15 minutes", watermark: str = "1 hour") -> DataFrame:
    """Views and likes per event-time window; each action id counted once."""
    valid = stream.filter(feed_action_valid()).select("action_id", "event_time",
                                                      norm_label("action").alias("action"))
    deduped = valid.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(["action_id"])
    return (deduped.groupBy(F.window("event_time", window))
            .agg(F.count_if(F.col("action") == "view").alias("views"),
                 F.count_if(F.col("action") == "like").alias("likes"))
            .select(F.col("window.start").alias("window_start"), "views", "likes"))


def message_counters(stream: DataFrame, window: str = "15 minutes", watermark: str = "1 hour",
                     rsd: float = 0.01) -> DataFrame:
    """Messages and estimated senders per send-time window; each message id once."""
    deduped = (stream.select("message_id", "sender_id", "sent_at").withWatermark("sent_at", watermark)
               .dropDuplicatesWithinWatermark(["message_id"]))
    return (deduped.groupBy(F.window("sent_at", window))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.approx_count_distinct("sender_id", rsd).alias("senders_est"))
            .select(F.col("window.start").alias("window_start"), "messages", "senders_est"))


def run_append(counts: DataFrame, out: str, checkpoint: str) -> None:
    """Write closed windows to a Parquet file sink (exactly once with the checkpoint)."""
    q = (counts.writeStream.outputMode("append").format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)


def stream_feed_counters_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "stream_feed_counters")
    run_append(feed_counters(read_stream(spark, base, "feed_actions")), f"{out}/windows", f"{out}/_checkpoint")
    return spark.read.schema("window_start timestamp, views bigint, likes bigint").parquet(f"{out}/windows")


def stream_message_counters_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "stream_message_counters")
    run_append(message_counters(read_stream(spark, base, "message_actions")), f"{out}/windows",
               f"{out}/_checkpoint")
    return spark.read.schema("window_start timestamp, messages bigint, senders_est bigint").parquet(
        f"{out}/windows")


# ---------------------------------------------------------- live alerts

def usual_bounds(actions: DataFrame, before, days: int = 7) -> DataFrame:
    """Bounds of hourly views and likes: (metric, hour, lower, upper), 48 rows.

    Half and one and a half times the median of the same hour on the ``days`` days before ``before``.
    """
    end = as_date(before)
    per_hour = actions.groupBy(F.date_trunc("hour", "event_time").alias("bucket")).agg(
        F.count_if(F.col("action") == "view").alias("views"), F.count_if(F.col("action") == "like").alias("likes"))
    grid = bucket_grid(actions.sparkSession, end - dt.timedelta(days=days), end, 60)
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0)).alias("value")) for m in ("views", "likes")])
    usual = (grid.join(per_hour, "bucket", "left").select(F.hour("bucket").alias("hour"), F.explode(metrics).alias("m"))
             .groupBy("m.metric", "hour").agg(F.median("m.value").alias("median")))
    return usual.select("metric", "hour", (F.col("median") * 0.5).alias("lower"), (F.col("median") * 1.5).alias("upper"))


def live_alerts(stream: DataFrame, bounds: DataFrame, start) -> DataFrame:
    """Closed hours from ``start`` on whose views or likes lie outside the bounds of their hour."""
    counts = feed_counters(stream, "1 hour").filter(F.col("window_start") >= utc_timestamp(start))
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("views", "likes")])
    rows = counts.select("window_start", F.hour("window_start").alias("hour"), F.explode(metrics).alias("m"))
    rows = rows.select("m.metric", "hour", "window_start", "m.value").join(F.broadcast(bounds), ["metric", "hour"])
    return rows.filter((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).select(
        "metric", "window_start", "value", "lower", "upper")


def stream_alerts_job(spark: SparkSession, base: str, start=None, out: str | None = None) -> DataFrame:
    """Append alerts of the feed's closed hours to ``out``/alerts and return them.

    ``start`` defaults to a week after the first day with activity. The bounds are stored
    with the first run, so a restarted job compares with the same ones.
    """
    feed = Tables(spark, base).feed_actions
    start = as_date(start) if start else resolve_range(feed)[0] + dt.timedelta(days=7)
    out = out or work_dir(spark, "stream_alerts")
    schema = T.StructType.fromDDL("metric string, hour int, lower double, upper double")
    if read_partitions(spark, f"{out}/bounds", schema).isEmpty():
        usual = usual_bounds(clean_actions_between(feed, start - dt.timedelta(days=7), start), start)
        usual.coalesce(1).write.mode("overwrite").parquet(f"{out}/bounds")
    bounds = read_partitions(spark, f"{out}/bounds", schema)
    run_append(live_alerts(read_stream(spark, base, "feed_actions"), bounds, start), f"{out}/alerts", f"{out}/_checkpoint")
    return spark.read.schema("metric string, window_start timestamp, value bigint, lower double, upper double").parquet(f"{out}/alerts")


# --------------------------------------------------------- profile upsert

_STATE_SCHEMA = "user_id bigint, field string, changed_at timestamp, update_id bigint, new_value string"


def upsert_profile_batch(batch: DataFrame, batch_id: int, users: DataFrame, target: str) -> None:
    """Merge one batch of profile changes into the stored latest-change state.

    The state keeps the latest change per (user, field) by (changed_at,
    update_id); merging is a max, so batch order and replays do not matter.
    Each batch writes a new state version from the last complete one before it,
    so a stop at any point loses nothing, and a replay writes the same version.
    """
    spark = batch.sparkSession
    changes = batch.select("user_id", "field", "changed_at", "update_id", "new_value")
    # A batch starts only after the one before it is complete, so every earlier version is whole.
    states = read_partitions(spark, f"{target}/state", T.StructType.fromDDL(f"{_STATE_SCHEMA}, v bigint"))
    last = states.filter(F.col("v") < batch_id).agg(F.max("v")).first()[0]
    if last is not None:
        changes = changes.unionByName(states.filter(F.col("v") == last).drop("v"))
    latest_changes(changes).write.mode("overwrite").parquet(f"{target}/state/v={batch_id}")
    stored = spark.read.schema(_STATE_SCHEMA).parquet(f"{target}/state/v={batch_id}")
    current_profiles(users, stored).write.mode("overwrite").parquet(f"{target}/current")


def stream_profile_upsert(spark: SparkSession, users: DataFrame, source: str, target: str, checkpoint: str,
                          files_per_batch: int | None = None) -> None:
    stream = read_stream(spark, source, "profile_updates", files_per_batch)
    q = (stream.writeStream.foreachBatch(lambda df, i: upsert_profile_batch(df, i, users, target))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)


def stream_profile_upsert_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "stream_profile_upsert")
    users = Tables(spark, base).app_users
    stream_profile_upsert(spark, users, base, out, f"{out}/_checkpoint")
    unchanged = current_profiles(users, spark.createDataFrame([], _STATE_SCHEMA))
    current = read_partitions(spark, f"{out}/current", unchanged.schema)
    # Before the first change arrives nothing is stored, and all users are as they registered.
    return (unchanged if current.isEmpty() else current).select(*CURRENT_COLUMNS)

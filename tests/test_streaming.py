"""Streaming jobs fed file by file, stopped and restarted, against batch answers."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_folders import data_dir
from feedpulse.operators.actions import clean_actions
from feedpulse.plans import profiles
from feedpulse.sources.tables import Tables
from feedpulse.streaming import jobs


def split_table(table: str, folder: str, parts: int, order: str | None, seed: int = 0) -> list[str]:
    """Write ``table`` of sf0.01 as ``parts`` files in ``folder`` (arrival order or shuffled)."""
    t = pq.read_table(os.path.join(data_dir("sf0.01"), f"{table}.parquet"))
    if order:
        t = t.take(pc.sort_indices(t, sort_keys=[(order, "ascending")]))
    else:
        import numpy as np
        t = t.take(np.random.default_rng(seed).permutation(t.num_rows))
    os.makedirs(folder, exist_ok=True)
    size = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{table}-{i:02d}.parquet")
        pq.write_table(t.slice(i * size, size), path)
        paths.append(path)
    return paths


def stage(paths: list[str], folder: str) -> None:
    """Copy files into a stream source in arrival order.

    The file source reads files in modification-time order, so each copy gets a
    strictly later time than the one before, as files arriving one by one would.
    """
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        target = os.path.join(folder, os.path.basename(p))
        shutil.copy(p, target)
        # The index in the name gives the arrival order; two seconds apart per file.
        arrival = 1_700_000_000 + 2 * int(os.path.basename(p).rsplit("-", 1)[1].split(".")[0])
        os.utime(target, (arrival, arrival))


def test_ingest_survives_a_restart(spark, scratch_dir):
    files = split_table("feed_actions", os.path.join(scratch_dir, "all"), 6, "received_at")
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    stage(files[:3], src)
    jobs.stream_ingest_feed(spark, src, f"{out}/clean", f"{out}/_ck", files_per_batch=1)
    stage(files[3:], src)
    jobs.stream_ingest_feed(spark, src, f"{out}/clean", f"{out}/_ck", files_per_batch=1)
    got = spark.read.parquet(f"{out}/clean")
    assert got.count() == got.select("action_id").distinct().count()
    want = clean_actions(Tables(spark, data_dir("sf0.01")).feed_actions)
    assert got.select("action_id").subtract(want.select("action_id")).count() == 0
    assert want.select("action_id").subtract(got.select("action_id")).count() == 0


def test_ingest_replayed_batch_adds_nothing(spark, scratch_dir):
    files = split_table("feed_actions", os.path.join(scratch_dir, "all"), 2, "received_at")
    batch = spark.read.schema(jobs.SCHEMAS["feed_actions"]).parquet(files[0])
    target, rejects = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "rejects")
    jobs.ingest_feed_batch(batch, 0, target, rejects)
    first = spark.read.parquet(target).count()
    jobs.ingest_feed_batch(batch, 0, target, rejects)
    assert spark.read.parquet(target).count() == first


def _feed_bounds(spark):
    """Per 15-minute window: (on-time distinct views, likes) and (all distinct views, likes)."""
    feed = Tables(spark, data_dir("sf0.01")).feed_actions
    from feedpulse.functions.columns import feed_action_valid, norm_label
    valid = feed.filter(feed_action_valid()).select("action_id", "event_time", "received_at",
                                                    norm_label("action").alias("action"))
    first = valid.groupBy("action_id").agg(F.min("received_at").alias("first_at"))
    v = valid.join(first, "action_id").withColumn("w", F.window("event_time", "15 minutes").start)
    on_time = F.col("first_at") <= F.col("event_time") + F.expr("INTERVAL 1 HOUR")
    agg = v.groupBy("w").agg(
        F.count_distinct(F.when(on_time & (F.col("action") == "view"), F.col("action_id"))).alias("lo_v"),
        F.count_distinct(F.when(on_time & (F.col("action") == "like"), F.col("action_id"))).alias("lo_l"),
        F.count_distinct(F.when(F.col("action") == "view", F.col("action_id"))).alias("hi_v"),
        F.count_distinct(F.when(F.col("action") == "like", F.col("action_id"))).alias("hi_l"))
    cutoff = valid.agg(F.max("event_time")).first()[0]
    return agg, cutoff


def test_feed_counters_respect_bounds_across_restart(spark, scratch_dir):
    files = split_table("feed_actions", os.path.join(scratch_dir, "all"), 6, "received_at")
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    stage(files[:2], src)
    jobs.run_append(jobs.feed_counters(jobs.read_stream(spark, src, "feed_actions", 1)), f"{out}/w", f"{out}/_ck")
    stage(files[2:], src)
    jobs.run_append(jobs.feed_counters(jobs.read_stream(spark, src, "feed_actions", 1)), f"{out}/w", f"{out}/_ck")
    got = spark.read.parquet(f"{out}/w")
    assert got.count() == got.select("window_start").distinct().count()
    bounds, last = _feed_bounds(spark)
    j = got.join(bounds, got["window_start"] == bounds["w"], "left")
    assert j.filter(F.col("w").isNull()).count() == 0
    bad = j.filter((F.col("views") < F.col("lo_v")) | (F.col("views") > F.col("hi_v"))
                   | (F.col("likes") < F.col("lo_l")) | (F.col("likes") > F.col("hi_l")))
    assert bad.count() == 0
    import datetime as dt
    closed = last - dt.timedelta(hours=1)
    latest = got.agg(F.max("window_start")).first()[0]
    assert latest + dt.timedelta(minutes=15) <= closed
    expected = bounds.filter(F.col("w") + F.expr("INTERVAL 15 MINUTES") <= F.lit(closed)) \
        .filter((F.col("lo_v") + F.col("lo_l")) > 0).count()
    assert got.count() >= expected


def test_message_counters_within_bounds(spark, scratch_dir):
    files = split_table("message_actions", os.path.join(scratch_dir, "all"), 4, "received_at")
    out = os.path.join(scratch_dir, "out")
    src = os.path.join(scratch_dir, "all")
    jobs.run_append(jobs.message_counters(jobs.read_stream(spark, src, "message_actions", 1)),
                    f"{out}/w", f"{out}/_ck")
    got = spark.read.parquet(f"{out}/w")
    msgs = Tables(spark, data_dir("sf0.01")).message_actions
    exact = (msgs.groupBy(F.window("sent_at", "15 minutes").start.alias("w"))
             .agg(F.count_distinct("message_id").alias("hi"), F.count_distinct("sender_id").alias("s")))
    j = got.join(exact, got["window_start"] == exact["w"])
    assert j.count() == got.count()
    assert j.filter(F.col("messages") > F.col("hi")).count() == 0
    assert j.filter(F.col("senders_est") > 1.05 * F.col("s")).count() == 0
    assert len(files) == 4


def test_profile_upsert_in_any_order_equals_batch(spark, scratch_dir):
    split_table("profile_updates", os.path.join(scratch_dir, "src"), 5, None, seed=11)
    out = os.path.join(scratch_dir, "out")
    users = Tables(spark, data_dir("sf0.01")).app_users
    jobs.stream_profile_upsert(spark, users, os.path.join(scratch_dir, "src"), out, f"{out}/_ck", 1)
    got = spark.read.parquet(f"{out}/current").select(*profiles.CURRENT_COLUMNS)
    t = Tables(spark, data_dir("sf0.01"))
    want = profiles.profile_current_upsert(t.app_users, t.profile_updates)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("batch_id", [0, 3])
def test_profile_batch_replay_is_harmless(spark, scratch_dir, batch_id):
    t = Tables(spark, data_dir("sf0.01"))
    batch = t.profile_updates
    target = os.path.join(scratch_dir, "dim")
    jobs.upsert_profile_batch(batch, batch_id, t.app_users, target)
    once = sorted(map(tuple, spark.read.parquet(f"{target}/current").collect()))
    jobs.upsert_profile_batch(batch, batch_id, t.app_users, target)
    assert sorted(map(tuple, spark.read.parquet(f"{target}/current").collect())) == once


def store_as_folder(spark, table: str, folder: str, parts: int = 3) -> str:
    """``table`` as Spark writes it: a folder of files with names of their own."""
    spark.read.parquet(f"{data_dir()}/{table}.parquet").repartition(parts).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_ingest_reads_a_table_that_is_a_folder(spark, scratch_dir):
    got = jobs.stream_ingest_feed_job(spark, store_as_folder(spark, "feed_actions", f"{scratch_dir}/in"))
    want = clean_actions(Tables(spark, data_dir()).feed_actions)
    assert sorted(r[0] for r in got.select("action_id").collect()) == sorted(r[0] for r in want.select("action_id").collect())


def test_windows_count_a_table_that_is_a_folder(spark, scratch_dir):
    found = jobs.stream_feed_counters_job(spark, store_as_folder(spark, "feed_actions", f"{scratch_dir}/in"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, jobs.stream_feed_counters_job(spark, data_dir()).collect())) != []


def test_ingest_before_anything_has_arrived(spark, scratch_dir):
    assert jobs.stream_ingest_feed_job(spark, scratch_dir).collect() == []


def test_profile_upsert_reads_a_table_that_is_a_folder(spark, scratch_dir):
    folder = store_as_folder(spark, "profile_updates", store_as_folder(spark, "app_users", f"{scratch_dir}/in"))
    t = Tables(spark, data_dir())
    want = profiles.profile_current_upsert(t.app_users, t.profile_updates)
    assert sorted(map(str, jobs.stream_profile_upsert_job(spark, folder).collect())) == sorted(map(str, want.collect()))


def test_profiles_before_any_change_has_arrived(spark, scratch_dir):
    got = jobs.stream_profile_upsert_job(spark, store_as_folder(spark, "app_users", f"{scratch_dir}/in"))
    users = Tables(spark, data_dir()).app_users
    assert sorted(r[0] for r in got.where("updated_at is null").collect()) == sorted(r[0] for r in users.select("user_id").collect())

"""Silence alerts against DuckDB, in one batch and in many, and while the source is still silent."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

from feedpulse.streaming import silence
from oracle import assert_same, check, duck
from table_folders import data_dir
from test_streaming import split_table, stage

NOON = dt.datetime(2026, 2, 3, 12)


def write_rows(spark, rows: list[tuple[int, str, int]], folder: str, number: int) -> None:
    """Feed rows that arrived so many minutes after noon, some of them sent long before."""
    at = lambda minutes: NOON + dt.timedelta(minutes=minutes)
    table = spark.createDataFrame([(at(came), at(came - held), os) for came, os, held in rows], "received_at timestamp, event_time timestamp, os string")
    table.coalesce(1).write.parquet(f"{folder}/parts/{number}")
    target = f"{folder}/in/feed_actions-{number:02d}.parquet"
    os.makedirs(f"{folder}/in", exist_ok=True)
    shutil.copy(glob.glob(f"{folder}/parts/{number}/*.parquet")[0], target)
    os.utime(target, (1_700_000_000 + 2 * number,) * 2)


def alerts(spark, folder: str) -> list[tuple]:
    rows = spark.read.parquet(f"{folder}/alerts/platform").collect()
    return sorted((r["source"], int((r["silent_since"] - NOON).total_seconds() // 60)) for r in rows)


def run(spark, folder: str) -> list[tuple]:
    ended = silence.silences(silence.read_stream(spark, f"{folder}/in", "feed_actions", 1), "platform", silence.live_platform())
    silence.run_append(ended, f"{folder}/alerts/platform", f"{folder}/checkpoint")
    return alerts(spark, folder)


def test_whole_tables_match_sql(spark):
    assert check(silence.stream_silence_alerts_job(spark, data_dir()), silence.STREAM_SILENCE_ALERTS_SQL, data_dir()) > 0


def test_batches_and_a_restart_change_nothing(spark, scratch_dir):
    source, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    parts = {t: split_table(t, f"{scratch_dir}/all", 4, "received_at") for t in ("feed_actions", "collector_lines")}
    for chosen in (slice(0, 2), slice(2, 4)):
        for paths in parts.values():
            stage(paths[chosen], source)
        silence.stream_silence_alerts(spark, source, out, files_per_batch=1)
    found = spark.read.parquet(f"{out}/alerts/platform", f"{out}/alerts/host").toPandas()
    assert_same(found, duck(data_dir()).execute(silence.STREAM_SILENCE_ALERTS_SQL).df())


def test_alert_comes_during_the_outage_and_once(spark, scratch_dir):
    write_rows(spark, [(0, "iOS", 0), (0, " ANDROID", 1), (30, "iOS", 0), (30, "android", 0)], scratch_dir, 0)
    write_rows(spark, [(50, "android", 0), (60, "android", 0)], scratch_dir, 1)
    assert run(spark, scratch_dir) == []  # exactly the timeout has passed
    # A backlog from the silent platform is no sign of life, but shows how late it is.
    write_rows(spark, [(61, "ios", 45)], scratch_dir, 2)
    assert run(spark, scratch_dir) == [("ios", 30)]
    write_rows(spark, [(80, "android", 0), (90, "ios", 0), (100, "android", 0)], scratch_dir, 3)
    assert run(spark, scratch_dir) == [("ios", 30)]
    write_rows(spark, [(140, None, 0)], scratch_dir, 4)
    assert run(spark, scratch_dir) == [("android", 100), ("ios", 30), ("ios", 90)]

"""Jobs that are run again, on larger data, or on rows that contradict one another."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedpulse.operators import abtests
from feedpulse.operators.actions import clean_actions, clean_actions_between
from feedpulse.plans import etl, nightly, reconcile
from feedpulse.sources.store import read_version, write_version
from feedpulse.sources.tables import SCHEMAS, Tables
from feedpulse.streaming import jobs
from table_folders import data_dir

FEED = SCHEMAS["feed_actions"]


def action(action_id, event, received=None, **other):
    """A made-up feed delivery."""
    row = {"action_id": action_id, "user_id": 1, "post_id": 1, "action": "view", "event_time": event,
           "received_at": received or event, "os": "iOS", "source": "ads", "app_version": "1"} | other
    return tuple(row[f] for f in FEED.fieldNames())


def day(n, hour=12):
    return dt.datetime(2026, 2, 1, hour) + dt.timedelta(days=n)


def test_mann_whitney_is_exact_on_many_units(spark):
    rng = np.random.default_rng(0)
    arm, x = rng.integers(0, 2, 300_000), rng.integers(0, 40_000, 300_000) / 7
    ranks = pd.Series(x).rank().to_numpy()
    n1 = int(arm.sum())
    exact = ranks[arm == 1].sum() - n1 * (n1 + 1) / 2
    units = spark.createDataFrame(pd.DataFrame({"arm": arm, "x": x})).repartition(7)
    for _ in range(2):
        assert abs(abtests.mann_whitney(units, "x", [0, 1]).first()["u"] - exact) < 0.5


def test_arm_with_only_nulls_keeps_its_row(spark):
    units = spark.createDataFrame([(0, 1.0), (0, 2.0), (1, None), (2, 3.0), (2, 5.0)], "arm int, ctr double")
    found = {r["arm"]: r["n1"] for r in abtests.welch_test(units, "ctr").collect()}
    assert found == {1: 0, 2: 2}


def test_range_of_days_equals_cleaning_everything(spark):
    feed = Tables(spark, data_dir()).feed_actions
    # A copy of an action that claims a day outside the range, but arrived first.
    copy = feed.filter(F.to_date("event_time") == "2026-02-20").limit(50).withColumns({
        "event_time": F.col("event_time") - F.expr("interval 30 days"), "received_at": F.col("event_time") - F.expr("interval 30 days")})
    feed = feed.union(copy)
    start, end = dt.date(2026, 2, 20), dt.date(2026, 2, 22)
    whole = clean_actions(feed).filter(F.col("day").between("2026-02-20", "2026-02-21"))
    part = clean_actions_between(feed, start, end)
    assert whole.exceptAll(part).count() == part.exceptAll(whole).count() == 0 and part.count() > 0


def test_day_that_became_empty_is_emptied_in_storage(spark, scratch_dir):
    target = os.path.join(scratch_dir, "days")
    rows = [action(1, day(0)), action(2, day(1)), action(3, day(5))]
    etl.etl_load_partitions(spark, spark.createDataFrame(rows, FEED), "2026-02-01", "2026-02-10", target)
    again = etl.etl_load_partitions(spark, spark.createDataFrame(rows[1:2], FEED), "2026-02-01", "2026-02-03", target)
    assert [(str(r["day"]), r["rows"]) for r in again.collect()] == [("2026-02-02", 1)]
    assert {r["action_id"] for r in spark.read.parquet(target).collect()} == {2, 3}


def test_failed_rerun_resumes_at_the_failed_stage(spark, scratch_dir, monkeypatch):
    t, out = Tables(spark, data_dir("sf0.001")), os.path.join(scratch_dir, "nightly")
    run = lambda **options: {r["stage"]: r["status"] for r in nightly.nightly_batch_run(spark, t, "2026-03-10", out, **options).collect()}
    assert set(run().values()) == {"ok"}

    def broken(*_):
        raise RuntimeError("made to fail for the test")

    with monkeypatch.context() as patch:
        patch.setattr(nightly, "etl_user_day_metrics", broken)
        expected = {"clean": "ok", "user_day": "failed", "mart": "skipped", "report": "ok", "alerts": "ok"}
        assert run() == expected and run(resume=True) == expected
    assert set(run(resume=True).values()) == {"ok"}


def test_stream_keeps_one_copy_however_far_apart(spark, scratch_dir):
    source, target = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "clean")
    for n, rows in enumerate(([action(7, day(0)), action(8, day(0))], [action(7, day(30)), action(9, day(30))])):
        spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(f"{source}/part{n}")
        for file in os.listdir(f"{source}/part{n}"):
            if file.endswith(".parquet"):
                os.rename(f"{source}/part{n}/{file}", f"{source}/feed_actions{n}.parquet")
        jobs.stream_ingest_feed(spark, source, target, f"{target}_checkpoint")
    assert sorted(r["action_id"] for r in spark.read.parquet(target).collect()) == [7, 8, 9]


def test_second_load_counts_its_own_repeats(spark, scratch_dir):
    for _ in range(2):
        etl.clean_feed_actions_job(spark, data_dir("sf0.001"), scratch_dir)
        stats = spark.read.parquet(f"{scratch_dir}/stats").first()
        assert stats["repeats"] > 0 and stats["rows"] == stats["clean"] + stats["rejected"] + stats["repeats"]


def test_bad_line_never_hides_a_good_one(spark):
    good = '{"id": %d, "uid": 1, "post": 2, "act": "view", "ts": "1770000000000"}'
    lines = [(0, day(0), "h", "broken"), (1, day(1), "h", good % -1), (2, day(1), "h", good % 0), (3, day(1), "h", good % 3)]
    actions, quarantine = etl.ingest_collector_lines(spark.createDataFrame(lines, "line_id long, received_at timestamp, host string, line string"))
    assert {r["action_id"] for r in actions.collect()} == {-1, 0, 3} and [r["line_id"] for r in quarantine.collect()] == [0]


def test_reconciliation_names_every_kind_of_difference(spark):
    measures = dict.fromkeys(etl.MART_MEASURES, 2)
    source = spark.createDataFrame([{"day": d.date(), "user_id": 1, "os": "ios", "gender": None, "age_band": "unknown"} | measures
                                    for d in (day(0), day(1), day(2))],
                                   "day date, user_id long, os string, gender string, age_band string, " + ", ".join(f"{m} long" for m in measures))
    mart = etl.etl_slice_mart(source.filter("day != '2026-02-02'").withColumn("views", F.when(F.col("day") == "2026-02-03", 1).otherwise(F.col("views"))))
    mart = mart.union(mart.filter("day = '2026-02-01'").withColumn("day", F.lit("2026-02-09").cast("date")))
    found = {(str(r["day"]), r["measure"]): (r["difference"], r["status"]) for r in reconcile.etl_reconcile(source, mart).collect()}
    assert found["2026-02-01", "views"] == (0, "ok") and found["2026-02-02", "users"] == (1, "missing")
    assert found["2026-02-03", "views"] == (1, "mismatch") and found["2026-02-03", "likes"] == (0, "ok")
    assert found["2026-02-09", "views"] == (-2, "stale") and len(found) == 4 * 7


def test_live_alerts_name_the_outage_once(spark, scratch_dir):
    found = jobs.stream_alerts_job(spark, data_dir(), out=scratch_dir)
    rows = [(r["metric"], r["window_start"]) for r in found.collect()]
    assert len(rows) == len(set(rows)) and found.filter("metric = 'likes' and window_start = '2026-03-03 20:00:00' and value > upper").count() == 1
    assert jobs.stream_alerts_job(spark, data_dir(), out=scratch_dir).count() == len(rows)  # a restart repeats nothing


def test_stopped_write_leaves_the_last_version(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    assert write_version(spark.range(3), path).count() == 3
    broken = spark.range(5).select(F.raise_error(F.lit("made to fail for the test")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        write_version(broken, path)
    assert read_version(spark, path).count() == 3
    assert write_version(spark.range(4), path).count() == 4 == read_version(spark, path).count()

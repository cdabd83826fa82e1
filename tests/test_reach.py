"""Reach from stored sketches against exact counts, and reloading single days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedpulse.plans import reach
from feedpulse.sources.store import read_partitions
from feedpulse.sources.tables import Tables
from oracle import duck
from table_folders import data_dir


def by_pair(rows) -> dict:
    return {(str(r["from_day"])[:10], str(r["to_day"])[:10], r["slice_a"], r["slice_b"]): r for r in rows}


def test_within_five_percent_of_exact_counts(spark):
    found = by_pair(reach.reach_overlap_report_job(spark, data_dir()).collect())
    exact = by_pair(duck(data_dir()).execute(reach.EXACT_OVERLAP_SQL).df().to_dict("records"))
    assert found.keys() == exact.keys() and len(exact) > 400
    assert all(abs(found[k]["users_est"] - r["shared"]) <= 0.05 * r["either"] for k, r in exact.items())


def test_large_slices_stay_within_five_percent(spark):
    """Sixty thousand users overflow a sketch; half of them see the second topic too."""
    users = spark.range(60_000).select(F.col("id").alias("user_id"), F.lit(dt.date(2026, 2, 2)).alias("day"))
    actions = users.withColumn("post_id", F.lit(1)).union(users.where("user_id < 30000").withColumn("post_id", F.lit(2)))
    posts = spark.createDataFrame([(1, " Art"), (2, None)], "post_id long, topic string")
    summaries = reach.reach_summaries(actions, posts)
    found = {(r["slice_a"], r["slice_b"]): r["users_est"] for r in reach.reach_overlap(summaries, reach.default_periods(summaries).limit(1)).collect()}
    expected = {("all", "all"): 60_000, ("all", "art"): 60_000, ("all", "unknown"): 30_000, ("art", "art"): 60_000, ("art", "unknown"): 30_000,
                ("unknown", "unknown"): 30_000}
    assert found.keys() == expected.keys() and all(abs(found[k] - n) <= 3000 for k, n in expected.items())


def test_reloading_a_day_replaces_only_that_day(spark, scratch_dir):
    t = Tables(spark, data_dir())
    reach.reach_overlap_report_job(spark, data_dir(), out=scratch_dir)
    path = f"{scratch_dir}/summaries"
    users = lambda: {(r["day"], r["slice"]): r["n"] for r in read_partitions(spark, path, reach.SUMMARIES).select(
        "day", "slice", F.theta_sketch_estimate("users").alias("n")).collect()}
    before, day = users(), dt.date(2026, 2, 10)
    reach.reload_reach(t.feed_actions.where("os = 'iOS'"), t.posts, path, day, day + dt.timedelta(days=1))
    after = users()
    assert {k: n for k, n in before.items() if k[0] != day} == {k: n for k, n in after.items() if k[0] != day}
    assert after[day, "all"] < before[day, "all"]
    reach.reload_reach(t.feed_actions, t.posts, path, day, day + dt.timedelta(days=1))
    assert users() == before
    # The stored table answers alone: periods of one's own, equal ones once.
    asked = [(day, day + dt.timedelta(days=1)), ("2026-02-10", "2026-02-11"), (day, day)]
    rows = reach.reach_overlap_report_job(spark, f"{scratch_dir}/nowhere", asked, scratch_dir).where("slice_a = slice_b").collect()
    assert {r["slice_a"]: r["users_est"] for r in rows} == {k[1]: n for k, n in before.items() if k[0] == day}
    assert len(rows) == len({r["slice_a"] for r in rows})

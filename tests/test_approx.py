"""Approximate reports against exact brute-force answers on the same data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_folders import data_dir
from feedpulse.functions.columns import slice_label
from feedpulse.operators.actions import clean_actions, valid_feed_rows
from feedpulse.plans import anomaly
from feedpulse.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def feed(spark, request):
    return Tables(spark, data_dir(request.param)).feed_actions


def test_daily_uniques_within_six_percent(feed):
    rows = valid_feed_rows(feed)
    est = anomaly.approx_daily_uniques(rows)
    per_os = rows.groupBy("day", slice_label("os_raw").alias("os")).agg(F.count_distinct("user_id").alias("exact"))
    total = rows.groupBy("day").agg(F.count_distinct("user_id").alias("exact")).withColumn("os", F.lit("all"))
    exact = per_os.unionByName(total)
    j = est.join(exact, ["day", "os"], "full")
    assert j.filter(F.col("users_est").isNull() | F.col("exact").isNull()).count() == 0
    assert j.filter(F.abs(F.col("users_est") - F.col("exact")) > 0.06 * F.col("exact")).count() == 0


def test_daily_uniques_ignore_repeated_rows(feed):
    rows = valid_feed_rows(feed)
    once = anomaly.approx_daily_uniques(rows).collect()
    twice = anomaly.approx_daily_uniques(rows.unionByName(rows)).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice))


def test_engagement_quantiles_within_rank_tolerance(feed):
    actions = clean_actions(feed)
    got = {r["day"]: r for r in anomaly.engagement_quantiles_approx(actions).collect()}
    per_user = actions.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("n")).collect()
    by_day: dict = {}
    for r in per_user:
        by_day.setdefault(r["day"], []).append(r["n"])
    assert set(by_day) == set(got)
    for day, ns in by_day.items():
        ns.sort()
        users = len(ns)
        row = got[day]
        assert row["users"] == users and row["max_actions"] == ns[-1]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target, slack = q * users, 0.01 * users
            ranks = [i + 1 for i, n in enumerate(ns) if n == row[name]]
            assert ranks, (day, name)
            assert min(abs(r - target) for r in ranks) <= slack + 1, (day, name)


def test_top_posts_lists_every_heavy_hitter(feed):
    actions = clean_actions(feed)
    got = anomaly.approx_top_posts(actions)
    views = actions.filter(F.col("action") == "view")
    per = views.groupBy("day", "post_id").agg(F.count(F.lit(1)).alias("v"))
    tot = views.groupBy("day").agg(F.count(F.lit(1)).alias("total"))
    exact = per.join(tot, "day")
    must = exact.filter(F.col("v") >= 0.01 * F.col("total")).select("day", "post_id")
    never = exact.filter(F.col("v") < 0.009 * F.col("total")).select("day", "post_id")
    assert must.join(got, ["day", "post_id"], "left_anti").count() == 0
    assert never.join(got, ["day", "post_id"], "left_semi").count() == 0
    j = got.join(exact, ["day", "post_id"])
    assert j.filter(F.abs(F.col("views_est") - F.col("v")) > 0.001 * F.col("total")).count() == 0


def test_daily_uniques_ignore_repeats_and_partitioning(spark):
    rows = spark.range(0, 200_000).select(F.lit("2026-01-01").cast("date").alias("day"), F.lit("iOS").alias("os_raw"),
                                          (F.col("id") * 7919 % 100_003).alias("user_id"))
    exact = rows.select("user_id").distinct().count()
    got = {r["users_est"] for n in (1, 5, 16) for r in anomaly.approx_daily_uniques(rows.union(rows.limit(n)).repartition(n)).collect()}
    assert len(got) == 1 and abs(got.pop() - exact) <= 0.03 * exact

"""Laws the jobs promise: repeatable loads, row accounting, sums and orderings."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from table_folders import data_dir
from feedpulse.operators.actions import clean_actions
from feedpulse.plans import audience, content, etl, profiles, reporting
from feedpulse.sources.tables import Tables


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def rows(df, *order):
    return sorted(tuple(r) for r in df.orderBy(*order).collect()) if order else sorted(map(tuple, df.collect()))


def test_kpis_ignore_partitioning_and_order(spark, base):
    feed = Tables(spark, base).feed_actions
    a = reporting.daily_feed_kpis(clean_actions(feed))
    b = reporting.daily_feed_kpis(clean_actions(feed.repartition(13).orderBy(F.rand(7))))
    assert rows(a) == rows(b)
    assert a.filter(F.col("actions") != F.col("views") + F.col("likes")).count() == 0


def test_active_users_are_ordered(spark, base):
    out = reporting.active_users_windows_job(spark, base)
    assert out.filter((F.col("dau") > F.col("wau")) | (F.col("wau") > F.col("mau"))).count() == 0
    days = [r["day"] for r in out.orderBy("day").collect()]
    assert all(b - a == dt.timedelta(days=1) for a, b in zip(days, days[1:]))


def test_load_twice_equals_once_and_halves_equal_whole(spark, base, scratch_dir):
    feed = Tables(spark, base).feed_actions
    whole, halves = os.path.join(scratch_dir, "whole"), os.path.join(scratch_dir, "halves")
    first = rows(etl.etl_load_partitions(spark, feed, "2026-02-02", "2026-03-16", whole))
    second = rows(etl.etl_load_partitions(spark, feed, "2026-02-02", "2026-03-16", whole))
    assert first == second
    a = rows(etl.etl_load_partitions(spark, feed, "2026-02-02", "2026-02-20", halves))
    b = rows(etl.etl_load_partitions(spark, feed, "2026-02-20", "2026-03-16", halves))
    assert sorted(a + b) == first
    stored = spark.read.schema(etl.CLEAN_SCHEMA).parquet(whole)
    assert rows(stored) == rows(spark.read.schema(etl.CLEAN_SCHEMA).parquet(halves))


def test_clean_accounts_for_every_row(spark, base, scratch_dir):
    feed = Tables(spark, base).feed_actions
    clean, rejects, stats = etl.clean_feed_actions(feed)
    s = stats.first()
    assert s["rows"] == feed.count()
    assert s["clean"] == clean.count() == clean.select("action_id").distinct().count()
    assert s["rejected"] == rejects.count()
    assert s["repeats"] >= 0
    out = os.path.join(scratch_dir, "clean")
    once = rows(etl.clean_feed_actions_job(spark, base, out))
    twice = rows(etl.clean_feed_actions_job(spark, base, out))
    assert once == twice


def test_collector_ingest_accounts_for_every_line(spark, base, scratch_dir):
    lines = Tables(spark, base).collector_lines
    actions, quarantine = etl.ingest_collector_lines(lines)
    good = etl.parse_collector_lines(lines).filter("good").count()
    n_actions, n_bad = actions.count(), quarantine.count()
    assert n_actions + n_bad + (good - n_actions) == lines.count()
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
    out = os.path.join(scratch_dir, "collector")
    assert rows(etl.ingest_collector_lines_job(spark, base, out)) == rows(etl.ingest_collector_lines_job(spark, base, out))


def test_extract_windows_split_cleanly(spark, base):
    feed = Tables(spark, base).feed_actions
    a = etl.extract_feed_by_arrival(feed, "2026-02-02", "2026-02-20")
    b = etl.extract_feed_by_arrival(feed, "2026-02-20", "2026-03-20")
    whole = etl.extract_feed_by_arrival(feed, "2026-02-02", "2026-03-20")
    assert a.count() + b.count() == whole.count()
    assert rows(a.unionByName(b)) == rows(whole)


def test_extract_filter_reaches_the_scan(spark, base):
    feed = Tables(spark, base).feed_actions
    plan = etl.extract_feed_by_arrival(feed, "2026-02-02", "2026-02-20")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "received_at" in plan.split("PushedFilters")[1][:300]


def test_scd2_intervals_have_no_gaps_or_overlaps(spark, base):
    t = Tables(spark, base)
    hist = profiles.profile_history_scd2(t.app_users, t.profile_updates)
    w = hist.select("user_id", "valid_from", "valid_to").collect()
    by_user: dict = {}
    for r in w:
        by_user.setdefault(r["user_id"], []).append((r["valid_from"], r["valid_to"]))
    assert len(by_user) == t.app_users.count()
    for spans in by_user.values():
        spans.sort()
        assert spans[-1][1] is None
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert hist.filter("is_current").count() == len(by_user)


def test_upsert_ignores_load_order(spark, base):
    t = Tables(spark, base)
    a = profiles.profile_current_upsert(t.app_users, t.profile_updates)
    b = profiles.profile_current_upsert(t.app_users, t.profile_updates.orderBy(F.rand(3)).repartition(5))
    assert rows(a) == rows(b)


def test_mart_slices_sum_to_day_totals(spark, base, scratch_dir):
    mart = etl.etl_slice_mart_job(spark, base, "2026-02-10", "2026-02-13", os.path.join(scratch_dir, "mart"))
    per = mart.groupBy("day", "dimension").agg(F.sum("users").alias("u"), F.sum("views").alias("v"))
    t = Tables(spark, base)
    ud = etl.etl_user_day_metrics(clean_actions(t.feed_actions), t.message_actions, t.app_users,
                                  "2026-02-10", "2026-02-13")
    tot = ud.groupBy("day").agg(F.count(F.lit(1)).alias("u"), F.sum("views").alias("v"))
    joined = per.join(tot.withColumnsRenamed({"u": "tu", "v": "tv"}), "day")
    assert joined.count() == 9
    assert joined.filter((F.col("u") != F.col("tu")) | (F.col("v") != F.col("tv"))).count() == 0


def test_audience_splits_add_up(spark, base):
    nvr = audience.new_vs_returning_daily_job(spark, base)
    assert nvr.filter(F.col("active") != F.col("new_users") + F.col("returning") + F.col("other")).count() == 0
    weekly = audience.audience_new_retained_gone_job(spark, base)
    wide = weekly.groupBy("week").pivot("status").agg(F.first("users"))
    t = Tables(spark, base)
    from feedpulse.operators.actions import valid_feed_rows
    act = (valid_feed_rows(t.feed_actions).select(F.to_date(F.date_trunc("week", "day")).alias("week"), "user_id")
           .distinct().groupBy("week").agg(F.count(F.lit(1)).alias("active")))
    j = wide.join(act, "week", "left")
    bad = j.filter(F.col("new") + F.col("retained") + F.col("returned") != F.coalesce("active", F.lit(0)))
    assert bad.count() == 0


def test_shares_sum_to_one(spark, base):
    ver = content.app_version_adoption_job(spark, base).groupBy("day").agg(F.sum("share").alias("s"))
    assert ver.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    tiers = audience.user_engagement_tiers_job(spark, base).groupBy("week").agg(
        F.sum("share_users").alias("s"), F.count(F.lit(1)).alias("n"))
    assert tiers.filter((F.abs(F.col("s") - 1) > 1e-9) | (F.col("n") != 3)).count() == 0


def test_sessions_cover_every_action(spark, base):
    actions = clean_actions(Tables(spark, base).feed_actions)
    sessions = audience.feed_sessions(actions)
    per_user = sessions.groupBy("user_id").agg(F.sum("actions").alias("n"))
    direct = actions.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    assert rows(per_user) == rows(direct)


def test_sessions_split_hot_users_across_chunks(spark):
    # Made-up actions of one user: bursts 20 minutes apart cross hour chunks.
    t0 = dt.datetime(2026, 2, 2, 0, 50)
    times = [t0 + dt.timedelta(minutes=20 * i) for i in range(6)] + [t0 + dt.timedelta(hours=5)]
    df = spark.createDataFrame([(1, t, "view") for t in times], "user_id bigint, event_time timestamp, action string")
    out = audience.feed_sessions(df).orderBy("session_start").collect()
    assert [r["actions"] for r in out] == [6, 1]
    assert out[0]["duration_s"] == 100 * 60.0


def test_digest_text_format(spark, base):
    comp = reporting.metric_period_comparison_job(spark, base)
    text = {r["day"]: r["text"] for r in reporting.report_digest_text(comp).collect()}
    got = {}
    for r in comp.collect():
        got.setdefault(r["day"], {}).setdefault(r["metric"], {})[r["lag"]] = r

    def pct(x):
        if x is None:
            return "n/a"
        from decimal import ROUND_HALF_UP, Decimal
        v = Decimal(repr(x * 100)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        return ("+" if v >= 0 else "") + f"{abs(v) if v == 0 else v}%"

    for day, metrics in got.items():
        parts = []
        for m in ("ctr", "dau", "likes", "views"):
            v = metrics[m][1]["value"]
            from decimal import ROUND_HALF_UP, Decimal
            val = "n/a" if v is None else (
                str(Decimal(repr(v)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)) if m == "ctr" else str(int(v)))
            parts.append(f"{m}={val} (1d {pct(metrics[m][1]['rel_change'])}, 7d {pct(metrics[m][7]['rel_change'])})")
        assert text[day] == "; ".join(parts)


def test_nightly_stages_match_standalone_jobs_and_rerun_is_stable(spark, base, scratch_dir):
    from feedpulse.operators.calendar import utc_timestamp
    from feedpulse.plans import anomaly, nightly
    t = Tables(spark, base)
    day = dt.date(2026, 3, 10)
    out = os.path.join(scratch_dir, "nightly")
    first = {r["stage"]: (r["rows"], r["status"]) for r in nightly.nightly_batch_run(spark, t, day, out).collect()}
    actions = clean_actions(t.feed_actions)
    nxt = day + dt.timedelta(days=1)
    ud = etl.etl_user_day_metrics(actions, t.message_actions, t.app_users, day, nxt)
    alerts = anomaly.alert_check(actions, t.message_actions, t.alert_rules.collect(), day - dt.timedelta(days=7), nxt)
    expected = {
        "clean": actions.filter(F.col("day") == F.lit(day)).count(),
        "user_day": ud.count(),
        "mart": etl.etl_slice_mart(ud).count(),
        "report": 7,
        "alerts": alerts.filter((F.col("bucket_start") >= utc_timestamp(day))
                                & (F.col("bucket_start") < utc_timestamp(nxt))).count(),
    }
    assert first == {k: (v, "ok") for k, v in expected.items()}
    stored = rows(spark.read.parquet(os.path.join(out, "mart")))
    again = {r["stage"]: (r["rows"], r["status"]) for r in nightly.nightly_batch_run(spark, t, day, out).collect()}
    assert again == first
    assert rows(spark.read.parquet(os.path.join(out, "mart"))) == stored
    resumed = {r["stage"]: (r["rows"], r["status"]) for r in
               nightly.nightly_batch_run(spark, t, day, out, resume=True).collect()}
    assert resumed == first

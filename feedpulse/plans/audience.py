"""Audience structure: cohorts, retention, new and returning users, tiers, sessions.

Activity is first reduced to distinct user-days or user-weeks; every window and
join after that runs on those compact sets. Per-user windows are only used on
such reduced sets or, for sessions, on chunks that bound the work per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import norm_label, safe_div, utc_day
from feedpulse.operators.actions import (
    CLEAN_ACTIONS_CTE, UNIQUE_MESSAGES_CTE, VALID_ROWS_CTE, activity_days, clean_actions, valid_feed_rows)
from feedpulse.operators.calendar import as_date, resolve_range
from feedpulse.session import materialize
from feedpulse.sources.tables import Tables


STATUSES = ("new", "retained", "returned", "gone")
TIERS = ("casual", "regular", "core")


def _week(c) -> F.Column:
    """Monday of the ISO week holding a date or timestamp (UTC)."""
    return F.to_date(F.date_trunc("week", c))


def _views_likes() -> list:
    return [F.count_if(F.col("action") == "view").alias("views"),
            F.count_if(F.col("action") == "like").alias("likes")]


# --------------------------------------------------------- retention cohorts

def weekly_retention_cohorts(spark: SparkSession, users: DataFrame, activity_days: DataFrame,
                             start, end) -> DataFrame:
    """Registration-week cohorts and the share active in each later week of [start, end)."""
    s, e = as_date(start), as_date(end)
    weeks = max((e - s).days // 7, 0)
    cohorts = (users.select("user_id", _week("registered_at").alias("cohort_week"))
               .filter((F.col("cohort_week") >= F.lit(s)) & (F.col("cohort_week") < F.lit(e))))
    active_weeks = (activity_days.filter((F.col("day") >= F.lit(s)) & (F.col("day") < F.lit(e)))
                    .select("user_id", _week("day").alias("week")).distinct())
    active = (cohorts.join(active_weeks, "user_id")
              .select("cohort_week",
                      (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
              .filter("week_offset >= 0")
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active")))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_week = s + dt.timedelta(days=7 * (weeks - 1))
    grid = sizes.select("cohort_week", "cohort_size", F.explode(F.sequence(
        F.lit(0), (F.datediff(F.lit(last_week), "cohort_week") / 7).cast("int"))).alias("week_offset"))
    out = grid.join(active, ["cohort_week", "week_offset"], "left")
    act = F.coalesce("active", F.lit(0)).cast("bigint")
    return out.select("cohort_week", F.col("week_offset").cast("int"), "cohort_size",
                      act.alias("active"), safe_div(act, F.col("cohort_size")).alias("retention"))


def week_range(feed: DataFrame, start=None, end=None) -> tuple[dt.date, dt.date]:
    """Whole ISO weeks covering the feed's day span, unless given."""
    s, e = resolve_range(feed, start, end)
    s = s - dt.timedelta(days=s.weekday())
    last = e - dt.timedelta(days=1)
    e = last - dt.timedelta(days=last.weekday()) + dt.timedelta(days=7)
    return s, e


def weekly_retention_cohorts_job(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, base)
    feed = t.feed_actions
    s, e = week_range(feed, start, end)
    days = activity_days(valid_feed_rows(feed), t.message_actions)
    return weekly_retention_cohorts(spark, t.app_users, days, s, e)


WEEK_SPAN_CTE = f"""
{VALID_ROWS_CTE},
wspan AS (SELECT date_trunc('week', min(day))::DATE AS lo,
                 (date_trunc('week', max(day)) + INTERVAL 7 DAY)::DATE AS hi FROM valid)"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH {WEEK_SPAN_CTE},
act AS (SELECT DISTINCT user_id, date_trunc('week', day)::DATE AS week FROM (
          SELECT user_id, day FROM valid UNION ALL
          SELECT sender_id, CAST(timezone('UTC', sent_at) AS DATE) FROM message_actions) a, wspan
        WHERE day >= wspan.lo AND day < wspan.hi),
coh AS (SELECT user_id, date_trunc('week', timezone('UTC', registered_at))::DATE AS cohort_week
        FROM app_users, wspan
        WHERE date_trunc('week', timezone('UTC', registered_at))::DATE >= wspan.lo
          AND date_trunc('week', timezone('UTC', registered_at))::DATE < wspan.hi),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM coh GROUP BY 1),
grid AS (SELECT cohort_week, cohort_size, CAST(o AS INTEGER) AS week_offset FROM sizes, wspan,
         range(0, (wspan.hi - sizes.cohort_week) // 7) t(o)),
a AS (SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_offset, count(*) AS active
      FROM coh JOIN act USING (user_id) WHERE week >= cohort_week GROUP BY 1, 2)
SELECT cohort_week, week_offset, cohort_size, coalesce(active, 0) AS active,
       coalesce(active, 0)::DOUBLE / cohort_size AS retention
FROM grid LEFT JOIN a USING (cohort_week, week_offset)
"""


# ---------------------------------------------------------- new vs returning

def new_vs_returning_daily(feed_rows: DataFrame, users: DataFrame) -> DataFrame:
    """Daily active feed users split by registration day: new, returning, other."""
    user_days = feed_rows.select("day", "user_id").distinct()
    reg = users.select("user_id", utc_day("registered_at").alias("reg_day"))
    joined = user_days.join(reg, "user_id", "left")
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("reg_day") == F.col("day")).alias("new_users"),
        F.count_if(F.col("reg_day") < F.col("day")).alias("returning"),
        F.count_if(F.col("reg_day").isNull() | (F.col("reg_day") > F.col("day"))).alias("other"))


def new_vs_returning_daily_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return new_vs_returning_daily(valid_feed_rows(t.feed_actions), t.app_users)


NEW_VS_RETURNING_DAILY_SQL = f"""
WITH {VALID_ROWS_CTE},
ud AS (SELECT DISTINCT day, user_id FROM valid),
j AS (SELECT ud.day, CAST(timezone('UTC', u.registered_at) AS DATE) AS reg_day
      FROM ud LEFT JOIN app_users u USING (user_id))
SELECT day, count(*) AS active, count(*) FILTER (WHERE reg_day = day) AS new_users,
       count(*) FILTER (WHERE reg_day < day) AS returning,
       count(*) FILTER (WHERE reg_day IS NULL OR reg_day > day) AS other
FROM j GROUP BY day
"""


# ------------------------------------------------- new / retained / gone

def audience_new_retained_gone(feed_rows: DataFrame) -> DataFrame:
    """Per week from the first to the last active week: new, retained, returned, gone."""
    uw = feed_rows.select("user_id", _week("day").alias("week")).distinct()
    w = Window.partitionBy("user_id").orderBy("week")
    marked = uw.select("user_id", "week", F.lag("week").over(w).alias("prev"),
                       F.lead("week").over(w).alias("next"))
    status = (F.when(F.col("prev").isNull(), "new")
              .when(F.col("prev") == F.date_sub("week", 7), "retained").otherwise("returned"))
    stays = F.coalesce(F.col("next") == F.date_add("week", 7), F.lit(False))
    counted = F.array_compact(F.array(
        F.struct(F.col("week"), status.alias("status")),
        F.when(~stays, F.struct(F.date_add("week", 7).alias("week"), F.lit("gone").alias("status")))))
    # A few rows per week, read for the range of weeks and again for the counts.
    counts = materialize(marked.select(F.explode(counted).alias("c")).groupBy("c.week", "c.status")
                         .agg(F.count(F.lit(1)).alias("users")), "audience")
    bounds = counts.filter("status != 'gone'").agg(F.min("week").alias("lo"), F.max("week").alias("hi"))
    grid = (bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week"))
            .select("week", F.explode(F.array(*[F.lit(x) for x in STATUSES])).alias("status")))
    return grid.join(counts, ["week", "status"], "left").select(
        "week", "status", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))


def audience_new_retained_gone_job(spark: SparkSession, base: str) -> DataFrame:
    return audience_new_retained_gone(valid_feed_rows(Tables(spark, base).feed_actions))


AUDIENCE_NEW_RETAINED_GONE_SQL = f"""
WITH {VALID_ROWS_CTE},
uw AS (SELECT DISTINCT user_id, date_trunc('week', day)::DATE AS week FROM valid),
m AS (SELECT user_id, week, lag(week) OVER (PARTITION BY user_id ORDER BY week) AS prev,
             lead(week) OVER (PARTITION BY user_id ORDER BY week) AS next FROM uw),
st AS (SELECT week, CASE WHEN prev IS NULL THEN 'new' WHEN prev = week - 7 THEN 'retained'
                         ELSE 'returned' END AS status FROM m
       UNION ALL SELECT week + 7, 'gone' FROM m WHERE next IS NULL OR next <> week + 7),
c AS (SELECT week, status, count(*) AS users FROM st GROUP BY 1, 2),
weeks AS (SELECT CAST(w AS DATE) AS week FROM range((SELECT min(week) FROM uw)::TIMESTAMP,
          (SELECT max(week) FROM uw)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 7 DAY) t(w)),
g AS (SELECT week, status FROM weeks, (VALUES ('new'), ('retained'), ('returned'), ('gone')) s(status))
SELECT week, status, coalesce(users, 0) AS users FROM g LEFT JOIN c USING (week, status)
"""


# -------------------------------------------------------- engagement tiers

def user_engagement_tiers(actions: DataFrame) -> DataFrame:
    """Weekly casual / regular / core tiers by active days, with users and views."""
    per_user = (actions.groupBy(_week("day").alias("week"), "user_id")
                .agg(F.count_distinct("day").alias("days"),
                     F.count_if(F.col("action") == "view").alias("views")))
    tier = F.when(F.col("days") <= 2, "casual").when(F.col("days") <= 5, "regular").otherwise("core")
    weeks = per_user.withColumn("tier", tier).groupBy("week").agg(F.count(F.lit(1)).alias("total"), *(
        F.struct(F.lit(x).alias("tier"), F.count_if(F.col("tier") == x).alias("users"),
                 F.coalesce(F.sum(F.when(F.col("tier") == x, F.col("views"))), F.lit(0)).alias("views")).alias(x) for x in TIERS))
    return weeks.select("week", "total", F.inline(F.array(*TIERS))).select(
        "week", "tier", "users", "views", safe_div(F.col("users"), F.col("total")).alias("share_users"))


def user_engagement_tiers_job(spark: SparkSession, base: str) -> DataFrame:
    return user_engagement_tiers(clean_actions(Tables(spark, base).feed_actions))


USER_ENGAGEMENT_TIERS_SQL = f"""
WITH {CLEAN_ACTIONS_CTE},
pu AS (SELECT date_trunc('week', day)::DATE AS week, user_id, count(DISTINCT day) AS days,
              count(*) FILTER (WHERE action = 'view') AS views FROM clean GROUP BY 1, 2),
c AS (SELECT week, CASE WHEN days <= 2 THEN 'casual' WHEN days <= 5 THEN 'regular' ELSE 'core' END AS tier,
             count(*) AS users, sum(views) AS views FROM pu GROUP BY 1, 2),
g AS (SELECT DISTINCT c.week, t.tier FROM c, (VALUES ('casual'), ('regular'), ('core')) t(tier))
SELECT g.week, g.tier, coalesce(users, 0) AS users, CAST(coalesce(views, 0) AS BIGINT) AS views,
       coalesce(users, 0)::DOUBLE / sum(coalesce(users, 0)) OVER (PARTITION BY g.week) AS share_users
FROM g LEFT JOIN c USING (week, tier)
"""


# ---------------------------------------------------------- lifetime summary

def user_lifetime_summary(actions: DataFrame, messages: DataFrame, users: DataFrame) -> DataFrame:
    """One row per active user: first and last activity, active days and volumes."""
    feed = actions.select("user_id", F.col("event_time").alias("ts"),
                          (F.col("action") == "view").cast("int").alias("v"),
                          (F.col("action") == "like").cast("int").alias("l"), F.lit(0).alias("m"))
    sent = messages.select(F.col("sender_id").alias("user_id"), F.col("sent_at").alias("ts"),
                           F.lit(0).alias("v"), F.lit(0).alias("l"), F.lit(1).alias("m"))
    per_user = (feed.unionByName(sent).groupBy("user_id")
                .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                     F.count_distinct(utc_day("ts")).alias("active_days"),
                     F.sum("v").cast("bigint").alias("views"), F.sum("l").cast("bigint").alias("likes"),
                     F.sum("m").cast("bigint").alias("messages_sent")))
    reg = users.select("user_id", "registered_at")
    gap = F.unix_micros("first_seen") - F.unix_micros("registered_at")
    return per_user.join(reg, "user_id", "left").select(
        "user_id", "first_seen", "last_seen", "active_days", "views", "likes", "messages_sent",
        F.floor(gap / F.lit(86_400_000_000)).cast("int").alias("days_to_first"))


def user_lifetime_summary_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    msgs = t.message_actions.select("message_id", "sender_id", "sent_at").distinct()
    return user_lifetime_summary(clean_actions(t.feed_actions), msgs, t.app_users)


USER_LIFETIME_SUMMARY_SQL = f"""
WITH {CLEAN_ACTIONS_CTE}, {UNIQUE_MESSAGES_CTE.strip()},
a AS (SELECT user_id, event_time AS ts, (action = 'view')::INT AS v, (action = 'like')::INT AS l, 0 AS m
      FROM clean UNION ALL SELECT sender_id, sent_at, 0, 0, 1 FROM msgs),
p AS (SELECT user_id, min(ts) AS first_seen, max(ts) AS last_seen,
             count(DISTINCT CAST(timezone('UTC', ts) AS DATE)) AS active_days,
             CAST(sum(v) AS BIGINT) AS views, CAST(sum(l) AS BIGINT) AS likes,
             CAST(sum(m) AS BIGINT) AS messages_sent FROM a GROUP BY user_id)
SELECT p.*, CAST(floor((epoch_us(first_seen) - epoch_us(u.registered_at)) / 86400000000) AS INTEGER)
         AS days_to_first
FROM p LEFT JOIN app_users u USING (user_id)
"""


# ------------------------------------------------------------- sessions

def feed_sessions(actions: DataFrame, gap_minutes: int = 30, chunk_minutes: int = 60) -> DataFrame:
    """Sessions of each user's feed activity separated by more than ``gap`` idle minutes.

    Sessionising needs each user's actions in time order. To keep a very active
    user from landing in one task, actions are first split into sessions inside
    (user, hour chunk) groups; the partial sessions, far fewer than actions, are
    then merged per user across chunk borders with the same gap rule.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    a = actions.select("user_id", "event_time",
                       (F.col("action") == "view").cast("int").alias("v"),
                       (F.col("action") == "like").cast("int").alias("l"),
                       F.floor(F.unix_micros("event_time") / F.lit(chunk_minutes * 60 * 1_000_000))
                       .alias("chunk"))
    w1 = Window.partitionBy("user_id", "chunk").orderBy("event_time")
    step = F.unix_micros("event_time") - F.unix_micros(F.lag("event_time").over(w1))
    a = a.withColumn("brk", F.when(step > gap_us, 1).otherwise(0))
    a = a.withColumn("sid", F.sum("brk").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    parts = (a.groupBy("user_id", "chunk", "sid")
             .agg(F.min("event_time").alias("s"), F.max("event_time").alias("e"),
                  F.count(F.lit(1)).alias("n"), F.sum("v").alias("v"), F.sum("l").alias("l")))
    w2 = Window.partitionBy("user_id").orderBy("s", "e")
    prev_end = F.max("e").over(w2.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn(
        "brk", F.when(F.coalesce(F.unix_micros("s") - F.unix_micros(prev_end) > gap_us, F.lit(True)), 1)
        .otherwise(0))
    parts = parts.withColumn("session", F.sum("brk").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = (parts.groupBy("user_id", "session")
                .agg(F.min("s").alias("session_start"), F.max("e").alias("session_end"),
                     F.sum("n").cast("bigint").alias("actions"), F.sum("v").cast("bigint").alias("views"),
                     F.sum("l").cast("bigint").alias("likes")))
    dur = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1_000_000.0)
    return sessions.select("user_id", "session_start", "session_end", "actions", "views", "likes",
                           dur.alias("duration_s"))


def feed_sessions_job(spark: SparkSession, base: str) -> DataFrame:
    return feed_sessions(clean_actions(Tables(spark, base).feed_actions))


FEED_SESSIONS_SQL = f"""
WITH {CLEAN_ACTIONS_CTE},
o AS (SELECT user_id, event_time, action,
             CASE WHEN epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY user_id
                  ORDER BY event_time)) > 1800000000 THEN 1 ELSE 0 END AS brk FROM clean),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY event_time
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS actions,
       count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1000000.0 AS duration_s
FROM s GROUP BY user_id, sid
"""


# ---------------------------------------------------- acquisition retention

def acquisition_source_retention(users: DataFrame, activity_days: DataFrame,
                                 start=None, end=None) -> DataFrame:
    """New users per registration day and source, with day-1 and day-7 activity."""
    reg = users.select("user_id", utc_day("registered_at").alias("reg_day"),
                       norm_label("source").alias("source"))
    if start is not None:
        reg = reg.filter(F.col("reg_day") >= F.lit(as_date(start)))
    if end is not None:
        reg = reg.filter(F.col("reg_day") < F.lit(as_date(end)))
    hits = (reg.join(activity_days, "user_id")
            .select("user_id", "reg_day", "source", F.datediff("day", "reg_day").alias("k"))
            .filter(F.col("k").isin(1, 7))
            .groupBy("user_id", "reg_day", "source")
            .agg(F.max((F.col("k") == 1).cast("int")).alias("d1"),
                 F.max((F.col("k") == 7).cast("int")).alias("d7")))
    per_user = reg.join(hits.select("user_id", "d1", "d7"), "user_id", "left")
    out = per_user.groupBy("reg_day", "source").agg(
        F.count(F.lit(1)).alias("new_users"),
        F.coalesce(F.sum("d1"), F.lit(0)).cast("bigint").alias("d1"),
        F.coalesce(F.sum("d7"), F.lit(0)).cast("bigint").alias("d7"))
    return out.select("reg_day", "source", "new_users", "d1", "d7",
                      safe_div(F.col("d1"), F.col("new_users")).alias("d1_rate"),
                      safe_div(F.col("d7"), F.col("new_users")).alias("d7_rate"))


def acquisition_source_retention_job(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, base)
    days = activity_days(valid_feed_rows(t.feed_actions), t.message_actions)
    return acquisition_source_retention(t.app_users, days, start, end)


ACQUISITION_SOURCE_RETENTION_SQL = f"""
WITH {VALID_ROWS_CTE},
ad AS (SELECT DISTINCT user_id, day FROM (SELECT user_id, day FROM valid UNION ALL
       SELECT sender_id, CAST(timezone('UTC', sent_at) AS DATE) FROM message_actions)),
r AS (SELECT user_id, CAST(timezone('UTC', registered_at) AS DATE) AS reg_day,
             lower(trim(source)) AS source FROM app_users),
f AS (SELECT r.*, EXISTS (SELECT 1 FROM ad WHERE ad.user_id = r.user_id AND ad.day = r.reg_day + 1) AS a1,
             EXISTS (SELECT 1 FROM ad WHERE ad.user_id = r.user_id AND ad.day = r.reg_day + 7) AS a7 FROM r)
SELECT reg_day, source, count(*) AS new_users, count(*) FILTER (WHERE a1) AS d1,
       count(*) FILTER (WHERE a7) AS d7, (count(*) FILTER (WHERE a1))::DOUBLE / count(*) AS d1_rate,
       (count(*) FILTER (WHERE a7))::DOUBLE / count(*) AS d7_rate
FROM f GROUP BY 1, 2
"""

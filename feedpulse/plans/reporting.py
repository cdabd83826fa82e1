"""Scheduled feed and app reports.

Each report is a function over DataFrames (``daily_feed_kpis(actions)``) plus a job
``*_job(spark, base, ...)`` that reads the raw tables below folder ``base``.
Reports aggregate as early as possible (per day, per user-day) so that every later
join and window runs over small, bounded inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import age_band, norm_label, safe_div, slice_label, utc_day
from feedpulse.operators.actions import (
    CLEAN_ACTIONS_CTE, VALID_ROWS_CTE, actions_in_range, clean_actions, clean_actions_between, valid_feed_rows)
from feedpulse.operators.calendar import as_date, day_calendar, resolve_range
from feedpulse.session import materialize, work_dir
from feedpulse.sources.tables import Tables

KPI_METRICS = ("ctr", "dau", "likes", "views")


def _views_likes() -> list:
    return [F.count_if(F.col("action") == "view").alias("views"),
            F.count_if(F.col("action") == "like").alias("likes")]


# ---------------------------------------------------------------- daily KPIs

def daily_feed_kpis(actions: DataFrame) -> DataFrame:
    """Per event day: actions, DAU, views, likes, CTR and likes per user."""
    return (actions.groupBy("day")
            .agg(F.count(F.lit(1)).alias("actions"),
                 F.count_distinct("user_id").alias("dau"), *_views_likes())
            .select("day", "actions", "dau", "views", "likes",
                    safe_div(F.col("likes"), F.col("views")).alias("ctr"),
                    safe_div(F.col("likes"), F.col("dau")).alias("likes_per_user")))


def daily_feed_kpis_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_feed_kpis(clean_actions(Tables(spark, base).feed_actions))


DAILY_FEED_KPIS_SQL = f"""
WITH {CLEAN_ACTIONS_CTE}
SELECT day, count(*) AS actions, count(DISTINCT user_id) AS dau,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       (count(*) FILTER (WHERE action = 'like'))::DOUBLE
         / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
       (count(*) FILTER (WHERE action = 'like'))::DOUBLE / count(DISTINCT user_id) AS likes_per_user
FROM clean GROUP BY day
"""


# ------------------------------------------------------- trailing active users

def active_users_windows(actions: DataFrame, windows: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Exact DAU/WAU/MAU for every day from the first to the last active day.

    A user active on day d covers the target days [d, d + N - 1] of an N-day
    window. Per user, consecutive active days overlap, so each active day only
    adds the part not covered by the previous one, as a +1/-1 pair in a
    difference array. That is at most two rows per user-day and window instead
    of N, and the per-day sums are a single small running total.
    """
    user_days = actions.select("user_id", "day").distinct()
    prev = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    marks = user_days.withColumn("prev", prev)
    deltas = [F.array(F.struct(F.col("day").alias("at"), F.lit(0).alias("w"), F.lit(0).alias("d")))]  # marks an active day
    for n in windows:
        first = F.when(F.col("prev").isNull(), F.col("day")).otherwise(
            F.greatest(F.col("day"), F.date_add(F.col("prev"), n)))
        last = F.date_add(F.col("day"), n - 1)
        deltas.append(F.when(first <= last, F.array(
            F.struct(first.alias("at"), F.lit(n).alias("w"), F.lit(1).alias("d")),
            F.struct(F.date_add(last, 1).alias("at"), F.lit(n).alias("w"), F.lit(-1).alias("d")))))
    changes = (marks.select(F.explode(F.flatten(F.array(
        *[F.coalesce(d, F.array().cast("array<struct<at:date,w:int,d:int>>")) for d in deltas])))
        .alias("c"))
        .select("c.*")
        .groupBy("at").agg(F.bool_or(F.col("w") == 0).alias("active"),
                           *[F.sum(F.when(F.col("w") == n, F.col("d"))).alias(str(n)) for n in windows]))
    changes = materialize(changes, "active_users")  # a row per day, read for the range and again for the sums
    bounds = changes.filter("active").agg(F.min("at").alias("lo"), F.max("at").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    joined = calendar.join(changes, calendar["day"] == changes["at"], "left")
    names = {1: "dau", 7: "wau", 30: "mau"}
    cols = [F.sum(F.coalesce(F.col(str(n)), F.lit(0))).over(running).cast("bigint")
            .alias(names.get(n, f"au{n}")) for n in windows]
    out = joined.select("day", *cols)
    if {1, 30} <= set(windows):
        out = out.withColumn("stickiness", safe_div(F.col("dau"), F.col("mau")))
    return out


def active_users_windows_job(spark: SparkSession, base: str) -> DataFrame:
    return active_users_windows(clean_actions(Tables(spark, base).feed_actions))


ACTIVE_USERS_WINDOWS_SQL = f"""
WITH {CLEAN_ACTIONS_CTE},
ud AS (SELECT DISTINCT user_id, day FROM clean),
cal AS (SELECT CAST(d AS DATE) AS day
        FROM range((SELECT min(day) FROM ud)::TIMESTAMP,
                   (SELECT max(day) FROM ud)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
agg AS (
  SELECT cal.day,
         count(DISTINCT ud.user_id) FILTER (WHERE ud.day = cal.day) AS dau,
         count(DISTINCT ud.user_id) FILTER (WHERE ud.day > cal.day - 7) AS wau,
         count(DISTINCT ud.user_id) AS mau
  FROM cal LEFT JOIN ud ON ud.day <= cal.day AND ud.day > cal.day - 30
  GROUP BY cal.day)
SELECT day, dau, wau, mau, dau::DOUBLE / NULLIF(mau, 0) AS stickiness FROM agg
"""


# -------------------------------------------------------- period comparison

def metric_period_comparison(kpis: DataFrame, metrics=("dau", "views", "likes", "ctr"),
                             lags=(1, 7)) -> DataFrame:
    """Each daily metric against its value ``lag`` calendar days earlier.

    The earlier value is found by date arithmetic and a join, so a missing day
    gives NULL instead of silently comparing with an older day.
    """
    long = kpis.select("day", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in metrics])).alias("m")).select("day", "m.metric", "m.value")
    lagged = long.select("day", "metric", "value",
                         F.explode(F.array(*[F.lit(int(x)) for x in lags])).alias("lag"))
    prev = long.select(F.col("day").alias("prev_day"), F.col("metric").alias("prev_metric"),
                       F.col("value").alias("prev_value"))
    joined = lagged.join(prev, (F.col("prev_metric") == F.col("metric"))
                         & (F.col("prev_day") == F.date_sub(F.col("day"), F.col("lag"))), "left")
    abs_change = F.col("value") - F.col("prev_value")
    return joined.select(
        "day", "metric", "lag", "value", "prev_value", abs_change.alias("abs_change"),
        F.when(F.col("prev_value") != 0, abs_change / F.col("prev_value")).alias("rel_change"))


def metric_period_comparison_job(spark: SparkSession, base: str) -> DataFrame:
    return metric_period_comparison(daily_feed_kpis_job(spark, base))


METRIC_PERIOD_COMPARISON_SQL = f"""
WITH k AS ({DAILY_FEED_KPIS_SQL}),
long AS (
  SELECT day, 'dau' AS metric, dau::DOUBLE AS value FROM k UNION ALL
  SELECT day, 'views', views::DOUBLE FROM k UNION ALL
  SELECT day, 'likes', likes::DOUBLE FROM k UNION ALL
  SELECT day, 'ctr', ctr FROM k),
lags AS (SELECT unnest([1, 7]) AS lag)
SELECT a.day, a.metric, lags.lag, a.value, b.value AS prev_value,
       a.value - b.value AS abs_change,
       (a.value - b.value) / NULLIF(b.value, 0) AS rel_change
FROM long a CROSS JOIN lags
LEFT JOIN long b ON b.metric = a.metric AND b.day = a.day - lags.lag
"""


# --------------------------------------------------------------- text digest

def _signed_pct(rel) -> F.Column:
    pct = F.round(rel * 100.0, 1) + F.lit(0.0)
    text = F.format_string("%.1f%%", pct)
    return F.when(rel.isNull(), F.lit("n/a")).when(pct >= 0, F.concat(F.lit("+"), text)).otherwise(text)


def report_digest_text(comparison: DataFrame, order=KPI_METRICS) -> DataFrame:
    """One ready-to-send line per day: each metric with its 1-day and 7-day change."""
    rank = {m: i for i, m in enumerate(order)}
    value = F.when(F.col("value").isNull(), F.lit("n/a")).when(
        F.col("metric") == "ctr", F.format_string("%.4f", F.round("value", 4))).otherwise(
        F.col("value").cast("decimal(38,0)").cast("string"))
    pos = F.lit(None).cast("int")
    for m, i in rank.items():
        pos = F.when(F.col("metric") == m, F.lit(i)).otherwise(pos)
    per_metric = (comparison.filter(F.col("metric").isin(*order))
                  .groupBy("day", "metric")
                  .agg(F.first("value", ignorenulls=True).alias("value"),
                       F.max(F.when(F.col("lag") == 1, F.col("rel_change"))).alias("r1"),
                       F.max(F.when(F.col("lag") == 7, F.col("rel_change"))).alias("r7")))
    parts = per_metric.select(
        "day", pos.alias("pos"),
        F.format_string("%s=%s (1d %s, 7d %s)", F.col("metric"), value,
                        _signed_pct(F.col("r1")), _signed_pct(F.col("r7"))).alias("part"))
    return (parts.groupBy("day")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "part"))).alias("parts"))
            .select("day", F.array_join(F.col("parts.part"), "; ").alias("text")))


def report_digest_text_job(spark: SparkSession, base: str) -> DataFrame:
    return report_digest_text(metric_period_comparison_job(spark, base))


# ----------------------------------------------------------- scheduled report

def daily_feed_report(spark: SparkSession, actions: DataFrame, report_day) -> DataFrame:
    """The report for ``report_day``: that day and the six before, with a summary line."""
    day = as_date(report_day)
    first = day - dt.timedelta(days=6)
    per_day = (actions.filter((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(day)))
               .groupBy("day").agg(F.count_distinct("user_id").alias("dau"), *_views_likes()))
    cal = day_calendar(spark, first, day + dt.timedelta(days=1))
    rows = cal.join(per_day, "day", "left").select(
        "day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("dau", "views", "likes")])
    rows = rows.withColumn("ctr", safe_div(F.col("likes"), F.col("views")))
    ctr_text = F.when(F.col("ctr").isNull(), F.lit("n/a")).otherwise(
        F.format_string("%.3f", F.round("ctr", 3)))
    summary = F.format_string("%s: DAU=%d, views=%d, likes=%d, CTR=%s",
                              F.date_format("day", "yyyy-MM-dd"), F.col("dau"), F.col("views"),
                              F.col("likes"), ctr_text)
    return rows.withColumn("summary", F.when(F.col("day") == F.lit(day), summary))


def daily_feed_report_job(spark: SparkSession, base: str, report_day=None,
                          out: str | None = None) -> DataFrame:
    """Build the report; the last day with activity is the default report day.

    The rows are saved under ``out/report_day=YYYY-MM-DD``, replacing an earlier
    run of the same report day.
    """
    feed = Tables(spark, base).feed_actions
    if report_day is None:
        report_day = resolve_range(feed)[1] - dt.timedelta(days=1)
    report = daily_feed_report(spark, clean_actions_between(
        feed, as_date(report_day) - dt.timedelta(days=7), as_date(report_day) + dt.timedelta(days=1)), report_day)
    saved = f"{out or work_dir(spark, 'feed_report')}/report_day={as_date(report_day).isoformat()}"
    report.coalesce(1).write.mode("overwrite").parquet(saved)  # eight rows
    return spark.read.schema(report.schema).parquet(saved)


DAILY_FEED_REPORT_SQL = f"""
WITH {CLEAN_ACTIONS_CTE},
rd AS (SELECT max(day) AS d FROM (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day
       FROM feed_actions WHERE user_id IS NOT NULL AND event_time IS NOT NULL
       AND lower(trim(action)) IN ('view', 'like') AND event_time <= received_at
       AND event_time >= received_at - INTERVAL 7 DAY)),
cal AS (SELECT CAST(rd.d - CAST(i AS INTEGER) AS DATE) AS day FROM rd, range(0, 7) t(i)),
agg AS (SELECT day, count(DISTINCT user_id) AS dau,
               count(*) FILTER (WHERE action = 'view') AS views,
               count(*) FILTER (WHERE action = 'like') AS likes FROM clean GROUP BY day),
r AS (SELECT cal.day, coalesce(dau, 0) AS dau, coalesce(views, 0) AS views,
             coalesce(likes, 0) AS likes,
             coalesce(likes, 0)::DOUBLE / NULLIF(coalesce(views, 0), 0) AS ctr
      FROM cal LEFT JOIN agg USING (day))
SELECT day, dau, views, likes, ctr,
       CASE WHEN day = (SELECT d FROM rd) THEN
         strftime(day, '%Y-%m-%d') || ': DAU=' || dau || ', views=' || views || ', likes=' || likes
         || ', CTR=' || coalesce(CAST(CAST(round(CAST(CAST(ctr AS VARCHAR) AS DECIMAL(38, 12)), 3)
                                         AS DECIMAL(38, 3)) AS VARCHAR), 'n/a')
       END AS summary
FROM r
"""


# -------------------------------------------------------------- whole-app day

def daily_app_report(spark: SparkSession, feed_rows: DataFrame, messages: DataFrame,
                     users: DataFrame, start, end) -> DataFrame:
    """Per day of [start, end): feed-only, messenger-only and both-app users,
    messages sent and new users by acquisition source."""
    s, e = as_date(start), as_date(end)

    def in_range(c):
        return (c >= F.lit(s)) & (c < F.lit(e))

    feed_users = (feed_rows.filter(in_range(F.col("day")))
                  .select("day", "user_id", F.lit(1).alias("f"), F.lit(0).alias("m")))
    msg = messages.select("message_id", "sender_id", utc_day("sent_at").alias("day")) \
        .filter(in_range(F.col("day")))
    msg_users = msg.select("day", F.col("sender_id").alias("user_id"),
                           F.lit(0).alias("f"), F.lit(1).alias("m"))
    per_user = (feed_users.unionByName(msg_users).groupBy("day", "user_id")
                .agg(F.max("f").alias("f"), F.max("m").alias("m")))
    usage = per_user.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if((F.col("f") == 1) & (F.col("m") == 0)).alias("feed_only"),
        F.count_if((F.col("f") == 0) & (F.col("m") == 1)).alias("msg_only"),
        F.count_if((F.col("f") == 1) & (F.col("m") == 1)).alias("both_users"))
    sent = msg.groupBy("day").agg(F.count_distinct("message_id").alias("messages"))
    src = norm_label("source")
    new = (users.select(utc_day("registered_at").alias("day"), src.alias("src"))
           .filter(in_range(F.col("day")))
           .groupBy("day").agg(F.count_if(F.col("src") == "ads").alias("new_ads"),
                               F.count_if(F.col("src") == "organic").alias("new_organic")))
    cal = day_calendar(spark, s, e)
    out = cal.join(usage, "day", "left").join(sent, "day", "left").join(new, "day", "left")
    cols = ["active_users", "feed_only", "msg_only", "both_users", "messages", "new_ads", "new_organic"]
    return out.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def daily_app_report_job(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, base)
    feed = t.feed_actions
    s, e = resolve_range(feed, start, end)
    return daily_app_report(spark, valid_feed_rows(feed), t.message_actions, t.app_users, s, e)


DAY_SPAN_CTE = f"""
{VALID_ROWS_CTE},
span AS (SELECT min(day) AS lo, max(day) + 1 AS hi FROM valid),
cal AS (SELECT CAST(d AS DATE) AS day FROM span,
        range(span.lo::TIMESTAMP, span.hi::TIMESTAMP, INTERVAL 1 DAY) t(d))"""

DAILY_APP_REPORT_SQL = f"""
WITH {DAY_SPAN_CTE},
fu AS (SELECT DISTINCT day, user_id FROM valid),
mu AS (SELECT DISTINCT CAST(timezone('UTC', sent_at) AS DATE) AS day, sender_id AS user_id
       FROM message_actions),
u AS (SELECT coalesce(fu.day, mu.day) AS day, fu.user_id IS NOT NULL AS f, mu.user_id IS NOT NULL AS m
      FROM fu FULL OUTER JOIN mu ON fu.day = mu.day AND fu.user_id = mu.user_id),
ua AS (SELECT day, count(*) AS active_users, count(*) FILTER (WHERE f AND NOT m) AS feed_only,
              count(*) FILTER (WHERE m AND NOT f) AS msg_only, count(*) FILTER (WHERE f AND m) AS both_users
       FROM u GROUP BY day),
ms AS (SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day, count(DISTINCT message_id) AS messages
       FROM message_actions GROUP BY 1),
nu AS (SELECT CAST(timezone('UTC', registered_at) AS DATE) AS day,
              count(*) FILTER (WHERE lower(trim(source)) = 'ads') AS new_ads,
              count(*) FILTER (WHERE lower(trim(source)) = 'organic') AS new_organic
       FROM app_users GROUP BY 1)
SELECT cal.day, coalesce(active_users, 0) AS active_users, coalesce(feed_only, 0) AS feed_only,
       coalesce(msg_only, 0) AS msg_only, coalesce(both_users, 0) AS both_users,
       coalesce(messages, 0) AS messages, coalesce(new_ads, 0) AS new_ads,
       coalesce(new_organic, 0) AS new_organic
FROM cal LEFT JOIN ua USING (day) LEFT JOIN ms USING (day) LEFT JOIN nu USING (day)
"""


# ------------------------------------------------------ segment rollup (geo)

def _in_days(df: DataFrame, start, end) -> DataFrame:
    """Rows of days [start, end); an open end keeps everything on that side."""
    if start is not None:
        df = df.filter(F.col("day") >= F.lit(as_date(start)))
    if end is not None:
        df = df.filter(F.col("day") < F.lit(as_date(end)))
    return df


def segment_rollup_breakdown(actions: DataFrame, users: DataFrame, start=None, end=None) -> DataFrame:
    """Views by country and city with subtotals, share of parent and rank in parent.

    Actions are first reduced to one row per user, so the join with the user
    dimension is one-to-one and a very active user cannot skew it. A parent's
    views equal the sum over its children, so share and rank come from one
    window over the rolled-up rows instead of a self-join.
    """
    per_user = _in_days(actions, start, end).groupBy("user_id").agg(*_views_likes())
    geo = users.select("user_id", slice_label("country").alias("country"),
                       slice_label("city").alias("city"))
    rows = (per_user.join(geo, "user_id", "left")
            .select("user_id", "views", "likes",
                    F.coalesce("country", F.lit("unknown")).alias("country"),
                    F.coalesce("city", F.lit("unknown")).alias("city")))
    rolled = (rows.rollup("country", "city")
              .agg(F.count(F.lit(1)).alias("users"), F.sum("views").alias("views"),
                   F.sum("likes").alias("likes"), F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 3, 0).when(F.col("gid") == 1, 1).otherwise(2)).cast("int")
    t = rolled.select(level.alias("level"),
                      F.when(F.col("gid") == 3, "all").otherwise(F.col("country")).alias("country"),
                      F.when(F.col("gid") >= 1, "all").otherwise(F.col("city")).alias("city"),
                      "users", "views", "likes")
    t = t.withColumn("pkey", F.when(F.col("level") == 2, F.col("country")).otherwise(F.lit("")))
    name = F.when(F.col("level") == 2, F.col("city")).otherwise(F.col("country"))
    siblings = Window.partitionBy("level", "pkey")
    ranked = siblings.orderBy(F.desc("views"), name.asc())
    return t.select(
        "level", "country", "city", "users", "views", "likes",
        safe_div(F.col("likes"), F.col("views")).alias("ctr"),
        F.when(F.col("level") > 0, safe_div(F.col("views"), F.sum("views").over(siblings))).alias("share"),
        F.when(F.col("level") == 0, F.lit(1)).otherwise(F.row_number().over(ranked)).cast("int").alias("rank"))


def segment_rollup_breakdown_job(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Whole log unless a day range is given."""
    t = Tables(spark, base)
    whole = start is None and end is None
    actions = clean_actions(t.feed_actions) if whole else actions_in_range(t.feed_actions, start, end)[0]
    return segment_rollup_breakdown(actions, t.app_users, start, end)


SEGMENT_ROLLUP_BREAKDOWN_SQL = f"""
WITH {CLEAN_ACTIONS_CTE},
pu AS (SELECT user_id, count(*) FILTER (WHERE action = 'view') AS views,
              count(*) FILTER (WHERE action = 'like') AS likes FROM clean GROUP BY user_id),
r AS (SELECT pu.*, coalesce(lower(trim(u.country)), 'unknown') AS country,
             coalesce(lower(trim(u.city)), 'unknown') AS city
      FROM pu LEFT JOIN app_users u USING (user_id)),
g AS (
  SELECT 0 AS level, 'all' AS country, 'all' AS city, count(*) AS users, sum(views) AS views,
         sum(likes) AS likes FROM r
  UNION ALL SELECT 1, country, 'all', count(*), sum(views), sum(likes) FROM r GROUP BY country
  UNION ALL SELECT 2, country, city, count(*), sum(views), sum(likes) FROM r GROUP BY country, city),
p AS (SELECT g.*, CASE level WHEN 0 THEN NULL WHEN 1 THEN (SELECT views FROM g WHERE level = 0)
                  ELSE (SELECT views FROM g g1 WHERE g1.level = 1 AND g1.country = g.country) END AS pv
      FROM g)
SELECT level, country, city, users, CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
       likes::DOUBLE / NULLIF(views, 0) AS ctr, views::DOUBLE / NULLIF(pv, 0) AS share,
       CAST(CASE WHEN level = 0 THEN 1 ELSE row_number() OVER (
         PARTITION BY level, CASE WHEN level = 2 THEN country ELSE '' END
         ORDER BY views DESC, CASE WHEN level = 2 THEN city ELSE country END) END AS INTEGER) AS rank
FROM p
"""


# ----------------------------------------------------- weekday/hour profile

def hourly_weekday_profile(spark: SparkSession, actions: DataFrame, start, end) -> DataFrame:
    """Average views, likes and distinct users per weekday and hour over [start, end)."""
    s, e = as_date(start), as_date(end)
    per_hour = (actions.filter((F.col("day") >= F.lit(s)) & (F.col("day") < F.lit(e)))
                .groupBy("day", F.hour("event_time").alias("hour"))
                .agg(F.count_distinct("user_id").alias("u"), *_views_likes()))
    per_slot = (per_hour.groupBy((F.weekday("day") + 1).alias("weekday"), "hour")
                .agg(F.sum("views").alias("v"), F.sum("likes").alias("l"), F.sum("u").alias("u")))
    days = (day_calendar(spark, s, e).groupBy((F.weekday("day") + 1).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("days")))
    slots = spark.range(0, 168).select((F.col("id") / 24 + 1).cast("int").alias("weekday"),
                                       (F.col("id") % 24).cast("int").alias("hour"))
    out = slots.join(days, "weekday", "left").join(per_slot, ["weekday", "hour"], "left")
    d = F.coalesce(F.col("days"), F.lit(0)).cast("bigint")

    def avg(c):
        return F.when(d > 0, F.coalesce(F.col(c), F.lit(0)) / d)

    return out.select("weekday", "hour", d.alias("days"), avg("v").alias("avg_views"),
                      avg("l").alias("avg_likes"), avg("u").alias("avg_users"))


def hourly_weekday_profile_job(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    feed = Tables(spark, base).feed_actions
    actions, s, e = actions_in_range(feed, start, end)
    return hourly_weekday_profile(spark, actions, s, e)


HOURLY_WEEKDAY_PROFILE_SQL = f"""
WITH {CLEAN_ACTIONS_CTE}, {DAY_SPAN_CTE.strip().rstrip(',')},
ph AS (SELECT day, hour(timezone('UTC', event_time)) AS hour, count(DISTINCT user_id) AS u,
              count(*) FILTER (WHERE action = 'view') AS v, count(*) FILTER (WHERE action = 'like') AS l
       FROM clean GROUP BY 1, 2),
ps AS (SELECT isodow(day) AS weekday, hour, sum(v) AS v, sum(l) AS l, sum(u) AS u FROM ph GROUP BY 1, 2),
dd AS (SELECT isodow(day) AS weekday, count(*) AS days FROM cal GROUP BY 1),
slots AS (SELECT CAST(i // 24 + 1 AS INTEGER) AS weekday, CAST(i % 24 AS INTEGER) AS hour FROM range(0, 168) t(i))
SELECT slots.weekday, slots.hour, coalesce(days, 0) AS days,
       CASE WHEN days > 0 THEN coalesce(v, 0)::DOUBLE / days END AS avg_views,
       CASE WHEN days > 0 THEN coalesce(l, 0)::DOUBLE / days END AS avg_likes,
       CASE WHEN days > 0 THEN coalesce(u, 0)::DOUBLE / days END AS avg_users
FROM slots LEFT JOIN dd USING (weekday) LEFT JOIN ps USING (weekday, hour)
"""


# ------------------------------------------------------ CTR by demographics

def ctr_by_demographics(actions: DataFrame, users: DataFrame, start=None, end=None) -> DataFrame:
    """Users, views, likes and CTR by gender, age band and os over [start, end)."""
    per_user = _in_days(actions, start, end).groupBy("user_id").agg(*_views_likes())
    dims = users.select("user_id", slice_label("gender").alias("gender"),
                        age_band("age").alias("age_band"), slice_label("os").alias("os"))
    rows = per_user.join(dims, "user_id", "left").select(
        F.coalesce("gender", F.lit("unknown")).alias("gender"),
        F.coalesce("age_band", F.lit("unknown")).alias("age_band"),
        F.coalesce("os", F.lit("unknown")).alias("os"), "views", "likes")
    return (rows.groupBy("gender", "age_band", "os")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("views").alias("views"),
                 F.sum("likes").alias("likes"))
            .withColumn("ctr", safe_div(F.col("likes"), F.col("views"))))


def ctr_by_demographics_job(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Whole log unless a day range is given."""
    t = Tables(spark, base)
    whole = start is None and end is None
    actions = clean_actions(t.feed_actions) if whole else actions_in_range(t.feed_actions, start, end)[0]
    return ctr_by_demographics(actions, t.app_users, start, end)


AGE_BAND_SQL = """CASE WHEN {a} IS NULL OR {a} < 13 OR {a} > 90 THEN 'unknown'
  WHEN {a} <= 17 THEN '13-17' WHEN {a} <= 24 THEN '18-24' WHEN {a} <= 34 THEN '25-34'
  WHEN {a} <= 44 THEN '35-44' WHEN {a} <= 54 THEN '45-54' ELSE '55+' END"""

CTR_BY_DEMOGRAPHICS_SQL = f"""
WITH {CLEAN_ACTIONS_CTE},
pu AS (SELECT user_id, count(*) FILTER (WHERE action = 'view') AS views,
              count(*) FILTER (WHERE action = 'like') AS likes FROM clean GROUP BY user_id)
SELECT coalesce(lower(trim(u.gender)), 'unknown') AS gender,
       {AGE_BAND_SQL.format(a='u.age')} AS age_band,
       coalesce(lower(trim(u.os)), 'unknown') AS os,
       count(*) AS users, CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       sum(likes)::DOUBLE / NULLIF(sum(views), 0) AS ctr
FROM pu LEFT JOIN app_users u USING (user_id) GROUP BY 1, 2, 3
"""


# Rounding half up on each double's shortest decimal text, as Spark's round does.
_HALF_UP = "round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 12)), {n})"

REPORT_DIGEST_TEXT_SQL = f"""
WITH c AS ({METRIC_PERIOD_COMPARISON_SQL}),
m AS (SELECT day, metric, any_value(value) AS value,
             max(rel_change) FILTER (WHERE lag = 1) AS r1, max(rel_change) FILTER (WHERE lag = 7) AS r7
      FROM c GROUP BY day, metric),
p AS (SELECT day, metric,
             CASE WHEN value IS NULL THEN 'n/a'
                  WHEN metric = 'ctr' THEN CAST(CAST({_HALF_UP.format(x='value', n=4)} AS DECIMAL(38, 4)) AS VARCHAR)
                  ELSE CAST(CAST(value AS BIGINT) AS VARCHAR) END AS v,
             CASE WHEN r1 IS NULL THEN 'n/a'
                  WHEN {_HALF_UP.format(x='r1 * 100', n=1)} >= 0
                    THEN '+' || CAST(CAST({_HALF_UP.format(x='r1 * 100', n=1)} AS DECIMAL(38, 1)) AS VARCHAR) || '%'
                  ELSE CAST(CAST({_HALF_UP.format(x='r1 * 100', n=1)} AS DECIMAL(38, 1)) AS VARCHAR) || '%' END AS d1,
             CASE WHEN r7 IS NULL THEN 'n/a'
                  WHEN {_HALF_UP.format(x='r7 * 100', n=1)} >= 0
                    THEN '+' || CAST(CAST({_HALF_UP.format(x='r7 * 100', n=1)} AS DECIMAL(38, 1)) AS VARCHAR) || '%'
                  ELSE CAST(CAST({_HALF_UP.format(x='r7 * 100', n=1)} AS DECIMAL(38, 1)) AS VARCHAR) || '%' END AS d7
      FROM m)
SELECT day, string_agg(metric || '=' || v || ' (1d ' || d1 || ', 7d ' || d7 || ')', '; '
                       ORDER BY CASE metric WHEN 'ctr' THEN 0 WHEN 'dau' THEN 1 WHEN 'likes' THEN 2 ELSE 3 END) AS text
FROM p GROUP BY day
"""

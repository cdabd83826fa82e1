"""Activation of new users: how far they get in their first week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import norm_label
from feedpulse.operators.actions import CLEAN_ACTIONS_CTE, clean_actions_between
from feedpulse.operators.calendar import resolve_range, utc_timestamp
from feedpulse.operators.quantiles import exact_percentiles
from feedpulse.sources.tables import Tables

def activation_funnel_weekly(users: DataFrame, actions: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Per registration week and source: users, and those who viewed, then liked, then wrote within 7 days.

    Only users registered in [start, end - 7 days) count, so that everyone had a full week.
    All steps of a user meet in one shuffle on the user.
    """
    week = F.make_dt_interval(days=F.lit(7))
    new = users.filter((F.col("registered_at") >= utc_timestamp(start)) & (F.col("registered_at") < utc_timestamp(end) - week)).select(
        "user_id", "registered_at", F.date_trunc("week", "registered_at").cast("date").alias("week"),
        F.coalesce(norm_label("source"), F.lit("\0")).alias("source"))  # NULL sources form a group of their own
    events = actions.select("user_id", F.col("action").alias("kind"), F.col("event_time").alias("at")).unionByName(
        messages.select(F.col("sender_id").alias("user_id"), F.lit("message").alias("kind"), F.col("sent_at").alias("at")))
    steps = new.join(events, "user_id", "left")
    timely = (F.col("at") >= F.col("registered_at")) & (F.col("at") < F.col("registered_at") + week)
    user = Window.partitionBy("user_id")
    first = lambda kind, after: F.min(F.when(timely & (F.col("kind") == kind) & after, F.col("at"))).over(user)
    steps = steps.withColumn("viewed", first("view", F.lit(True)))
    steps = steps.withColumn("liked", first("like", F.col("at") >= F.col("viewed")))
    steps = steps.withColumn("messaged", first("message", F.col("at") >= F.col("liked")))
    reached = steps.groupBy("user_id", "week", "source").agg(
        *[F.first(c).alias(c) for c in ("registered_at", "viewed", "liked", "messaged")])
    counts = reached.groupBy("week", "source").agg(
        F.count(F.lit(1)).alias("registered"), *[F.count(c).alias(c) for c in ("viewed", "liked", "messaged")])
    hours = (F.unix_micros("liked") - F.unix_micros("registered_at")) / 3.6e9
    median = exact_percentiles(reached.filter("liked is not null").select("week", "source", hours.alias("hours")),
                               ["week", "source"], "hours", {"median_hours_to_like": 0.5}).drop("_n")
    return counts.join(median, ["week", "source"], "left").withColumn("source", F.nullif("source", F.lit("\0")))


def activation_funnel_weekly_job(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, base)
    s, e = resolve_range(t.feed_actions, start, end)
    actions = clean_actions_between(t.feed_actions, s, e + dt.timedelta(days=1))
    return activation_funnel_weekly(t.app_users, actions, t.message_actions, s, e)


ACTIVATION_FUNNEL_WEEKLY_SQL = f"""
WITH {CLEAN_ACTIONS_CTE},
span AS (SELECT min(day)::TIMESTAMPTZ AS lo, (max(day) + 1)::TIMESTAMPTZ - INTERVAL 7 DAY AS hi FROM clean),
n AS (SELECT user_id, registered_at AS r, CAST(date_trunc('week', timezone('UTC', registered_at)) AS DATE) AS week,
             lower(trim(source)) AS source FROM app_users, span WHERE registered_at >= lo AND registered_at < hi),
v AS (SELECT n.user_id, min(event_time) AS v FROM n JOIN clean USING (user_id)
      WHERE action = 'view' AND event_time >= r AND event_time < r + INTERVAL 7 DAY GROUP BY 1),
l AS (SELECT n.user_id, min(event_time) AS l FROM n JOIN clean USING (user_id) JOIN v USING (user_id)
      WHERE action = 'like' AND event_time >= v AND event_time < r + INTERVAL 7 DAY GROUP BY 1),
m AS (SELECT n.user_id, min(sent_at) AS m FROM n JOIN l USING (user_id) JOIN message_actions ON sender_id = n.user_id
      WHERE sent_at >= l AND sent_at < r + INTERVAL 7 DAY GROUP BY 1)
SELECT week, n.source, count(*) AS registered, count(v) AS viewed, count(l) AS liked, count(m) AS messaged,
       median((epoch_us(l) - epoch_us(r)) / 3.6e9) AS median_hours_to_like
FROM n LEFT JOIN v USING (user_id) LEFT JOIN l USING (user_id) LEFT JOIN m USING (user_id) GROUP BY 1, 2
"""

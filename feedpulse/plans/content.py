"""Content and messenger reports: posts, topics, authors, app versions, messages.

One viral post can hold a large share of all actions and one official account a
large share of all messages. Every report here therefore aggregates per
(day, post) or (day, receiver) with map-side partial aggregation before any join,
so a hot key is reduced to one row per task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import safe_div, slice_label, utc_day
from feedpulse.operators.actions import CLEAN_ACTIONS_CTE, UNIQUE_MESSAGES_CTE, actions_in_range, clean_actions
from feedpulse.operators.calendar import as_date, utc_timestamp
from feedpulse.sources.tables import Tables


def _views_likes() -> list:
    return [F.count_if(F.col("action") == "view").alias("views"),
            F.count_if(F.col("action") == "like").alias("likes")]


# ----------------------------------------------------------- top posts

def top_posts_daily(actions: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` posts with most views, with likes, viewers and CTR."""
    per_post = (actions.groupBy("day", "post_id")
                .agg(*_views_likes(),
                     F.count_distinct(F.when(F.col("action") == "view", F.col("user_id"))).alias("viewers")))
    w = Window.partitionBy("day").orderBy(F.desc("views"), F.desc("likes"), F.asc("post_id"))
    return (per_post.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int"), "post_id", "views", "likes", "viewers",
                    safe_div(F.col("likes"), F.col("views")).alias("ctr")))


def top_posts_daily_job(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return top_posts_daily(clean_actions(Tables(spark, base).feed_actions), k)


TOP_POSTS_DAILY_SQL = f"""
WITH {CLEAN_ACTIONS_CTE},
p AS (SELECT day, post_id, count(*) FILTER (WHERE action = 'view') AS views,
             count(*) FILTER (WHERE action = 'like') AS likes,
             count(DISTINCT user_id) FILTER (WHERE action = 'view') AS viewers FROM clean GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, likes DESC, post_id) AS rank FROM p)
SELECT day, CAST(rank AS INTEGER) AS rank, post_id, views, likes, viewers,
       likes::DOUBLE / NULLIF(views, 0) AS ctr FROM r WHERE rank <= 10
"""


# ------------------------------------------------------ topic engagement

def topic_engagement_daily(actions: DataFrame, posts: DataFrame) -> DataFrame:
    """Per day and topic: views, likes, CTR and distinct posts viewed."""
    per_post = actions.groupBy("day", "post_id").agg(*_views_likes())
    topics = posts.select("post_id", slice_label("topic").alias("topic"))
    joined = per_post.join(topics, "post_id", "left").select(
        "day", F.coalesce("topic", F.lit("unknown")).alias("topic"), "post_id", "views", "likes")
    return (joined.groupBy("day", "topic")
            .agg(F.sum("views").alias("views"), F.sum("likes").alias("likes"),
                 F.count_if(F.col("views") > 0).alias("posts_viewed"))
            .select("day", "topic", "views", "likes",
                    safe_div(F.col("likes"), F.col("views")).alias("ctr"), "posts_viewed"))


def topic_engagement_daily_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return topic_engagement_daily(clean_actions(t.feed_actions), t.posts)


TOPIC_ENGAGEMENT_DAILY_SQL = f"""
WITH {CLEAN_ACTIONS_CTE}
SELECT day, coalesce(lower(trim(p.topic)), 'unknown') AS topic,
       count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
       (count(*) FILTER (WHERE action = 'like'))::DOUBLE / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
       count(DISTINCT c.post_id) FILTER (WHERE action = 'view') AS posts_viewed
FROM clean c LEFT JOIN posts p USING (post_id) GROUP BY 1, 2
"""


# ------------------------------------------------------ author engagement

def author_engagement(actions: DataFrame, posts: DataFrame, start, end) -> DataFrame:
    """Per author: posts created in [start, end) and the activity they received there.

    Actions are reduced to one row per (post, user) before the join with the
    posts, so the join input of a viral post is its distinct audience, and
    adaptive execution splits that partition if it is still skewed.
    """
    lo, hi = utc_timestamp(as_date(start)), utc_timestamp(as_date(end))
    ranged = posts.filter((F.col("created_at") >= lo) & (F.col("created_at") < hi)) \
        .select("post_id", "author_id")
    per_pair = (actions.filter((F.col("event_time") >= lo) & (F.col("event_time") < hi))
                .groupBy("post_id", "user_id").agg(*_views_likes()))
    per_author_user = (per_pair.join(ranged, "post_id")
                       .groupBy("author_id", "user_id")
                       .agg(F.sum("views").alias("views"), F.sum("likes").alias("likes")))
    activity = per_author_user.groupBy("author_id").agg(
        F.sum("views").alias("views"), F.sum("likes").alias("likes"),
        F.count_if(F.col("views") > 0).alias("viewers"))
    counts = ranged.groupBy("author_id").agg(F.count(F.lit(1)).alias("posts"))
    out = counts.join(activity, "author_id", "left")
    views = F.coalesce("views", F.lit(0)).cast("bigint")
    likes = F.coalesce("likes", F.lit(0)).cast("bigint")
    return out.select("author_id", "posts", views.alias("views"), likes.alias("likes"),
                      F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"),
                      safe_div(likes, views).alias("ctr"))


def author_engagement_job(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    t = Tables(spark, base)
    feed = t.feed_actions
    actions, s, e = actions_in_range(feed, start, end)
    return author_engagement(actions, t.posts, s, e)


AUTHOR_ENGAGEMENT_SQL = f"""
WITH {CLEAN_ACTIONS_CTE},
span AS (SELECT min(day)::TIMESTAMPTZ AS lo, (max(day) + 1)::TIMESTAMPTZ AS hi FROM (
         SELECT CAST(timezone('UTC', event_time) AS DATE) AS day FROM feed_actions
         WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND lower(trim(action)) IN ('view', 'like')
           AND event_time <= received_at AND event_time >= received_at - INTERVAL 7 DAY)),
rp AS (SELECT post_id, author_id FROM posts, span WHERE created_at >= span.lo AND created_at < span.hi),
a AS (SELECT rp.author_id, c.user_id, c.action FROM clean c JOIN rp USING (post_id), span
      WHERE c.event_time >= span.lo AND c.event_time < span.hi),
agg AS (SELECT author_id, count(*) FILTER (WHERE action = 'view') AS views,
               count(*) FILTER (WHERE action = 'like') AS likes,
               count(DISTINCT user_id) FILTER (WHERE action = 'view') AS viewers FROM a GROUP BY 1),
pc AS (SELECT author_id, count(*) AS posts FROM rp GROUP BY 1)
SELECT author_id, posts, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
       coalesce(viewers, 0) AS viewers, likes::DOUBLE / NULLIF(views, 0) AS ctr
FROM pc LEFT JOIN agg USING (author_id)
"""


# -------------------------------------------------------- app versions

def app_version_adoption(actions: DataFrame) -> DataFrame:
    """Per day and trimmed app version: users, actions and share of the day's actions."""
    per = (actions.groupBy("day", F.trim("app_version").alias("app_version"))
           .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("actions")))
    total = F.sum("actions").over(Window.partitionBy("day"))
    return per.select("day", "app_version", "users", "actions",
                      safe_div(F.col("actions"), total).alias("share"))


def app_version_adoption_job(spark: SparkSession, base: str) -> DataFrame:
    return app_version_adoption(clean_actions(Tables(spark, base).feed_actions))


APP_VERSION_ADOPTION_SQL = f"""
WITH {CLEAN_ACTIONS_CTE},
p AS (SELECT day, trim(app_version) AS app_version, count(DISTINCT user_id) AS users, count(*) AS actions
      FROM clean GROUP BY 1, 2)
SELECT *, actions::DOUBLE / sum(actions) OVER (PARTITION BY day) AS share FROM p
"""


# ------------------------------------------------------- messenger KPIs

def messenger_daily_kpis(messages: DataFrame) -> DataFrame:
    """Per send day: messages, senders, receivers, messages per sender, text length."""
    m = messages.select("message_id", "sender_id", "receiver_id", "msg_type", "body_len",
                        utc_day("sent_at").alias("day")).distinct()
    is_text = F.col("msg_type") == "text"
    per = m.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("sender_id").alias("senders"),
        F.count_distinct("receiver_id").alias("receivers"),
        F.count_if(is_text).alias("text_messages"),
        F.avg(F.when(is_text, F.col("body_len"))).alias("avg_text_len"))
    return per.select("day", "messages", "senders", "receivers",
                      safe_div(F.col("messages"), F.col("senders")).alias("per_sender"),
                      "text_messages", "avg_text_len")


def messenger_daily_kpis_job(spark: SparkSession, base: str) -> DataFrame:
    return messenger_daily_kpis(Tables(spark, base).message_actions)


MESSENGER_DAILY_KPIS_SQL = f"""
WITH {UNIQUE_MESSAGES_CTE.strip()}
SELECT day, count(*) AS messages, count(DISTINCT sender_id) AS senders,
       count(DISTINCT receiver_id) AS receivers, count(*)::DOUBLE / count(DISTINCT sender_id) AS per_sender,
       count(*) FILTER (WHERE msg_type = 'text') AS text_messages,
       avg(body_len) FILTER (WHERE msg_type = 'text') AS avg_text_len
FROM msgs GROUP BY day
"""


# ------------------------------------------------------ reciprocity

def messenger_reciprocity(messages: DataFrame) -> DataFrame:
    """Per day: user pairs who messaged, pairs writing both ways, and the busiest receiver's load."""
    m = messages.select("message_id", "sender_id", "receiver_id", utc_day("sent_at").alias("day")).distinct()
    edges = m.select("day", "sender_id", "receiver_id").distinct()
    pairs = (edges.groupBy("day", F.least("sender_id", "receiver_id").alias("a"),
                           F.greatest("sender_id", "receiver_id").alias("b"))
             .agg(F.count(F.lit(1)).alias("dirs")))
    per_day = pairs.groupBy("day").agg(F.count(F.lit(1)).alias("pairs"),
                                       F.count_if(F.col("dirs") == 2).alias("mutual"))
    inbox = m.groupBy("day", "receiver_id").agg(F.count(F.lit(1)).alias("n"))
    top = inbox.groupBy("day").agg(F.max("n").alias("one_way_to_top"))
    return per_day.join(top, "day").select(
        "day", "pairs", "mutual", safe_div(F.col("mutual"), F.col("pairs")).alias("reciprocity"),
        "one_way_to_top")


def messenger_reciprocity_job(spark: SparkSession, base: str) -> DataFrame:
    return messenger_reciprocity(Tables(spark, base).message_actions)


MESSENGER_RECIPROCITY_SQL = f"""
WITH {UNIQUE_MESSAGES_CTE.strip()},
e AS (SELECT DISTINCT day, sender_id, receiver_id FROM msgs),
p AS (SELECT day, least(sender_id, receiver_id) AS a, greatest(sender_id, receiver_id) AS b, count(*) AS dirs
      FROM e GROUP BY 1, 2, 3),
pd AS (SELECT day, count(*) AS pairs, count(*) FILTER (WHERE dirs = 2) AS mutual FROM p GROUP BY 1),
ib AS (SELECT day, receiver_id, count(*) AS n FROM msgs GROUP BY 1, 2),
t AS (SELECT day, max(n) AS one_way_to_top FROM ib GROUP BY 1)
SELECT day, pairs, mutual, mutual::DOUBLE / pairs AS reciprocity, one_way_to_top FROM pd JOIN t USING (day)
"""

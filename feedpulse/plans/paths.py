"""Which interests lead to which: frequent paths through post topics within a user's day.

A path such as "music > travel" counts for a visit when its topics were viewed in that order,
with other views in between or not. Paths grow by one topic at a time, and only those that enough
visits contain grow further: leaving a topic out of a path never makes it rarer, so none is lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import norm_label
from feedpulse.operators.actions import CLEAN_ACTIONS_CTE, clean_actions
from feedpulse.session import materialize
from feedpulse.sources.tables import Tables

#: Up to so many frequent paths are sent to every task; more are joined by a shuffle.
BROADCAST_PATHS = 100_000


def topic_visits(actions: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per user and UTC day with at least two views: user_id, day and the topics viewed, in order."""
    topics = posts.select("post_id", norm_label("topic").alias("topic"))
    views = actions.where("action = 'view'").select("user_id", "day", "event_time", "action_id", "post_id").join(topics, "post_id", "left")
    view = F.struct("event_time", "action_id", F.coalesce("topic", F.lit("unknown")).alias("topic"))
    return (views.groupBy("user_id", "day").agg(F.array_sort(F.collect_list(view)).alias("views"))
            .where(F.size("views") > 1).select("user_id", "day", F.col("views.topic").alias("topics")))


def _longer(paths: DataFrame) -> DataFrame:
    """Each visit's paths with one more topic: its first view after the path so far leaves the most ``rest`` to go on."""
    after = F.array_position("rest", F.col("topic")).cast("int") + 1
    return paths.withColumn("topic", F.explode(F.array_distinct("rest"))).select(
        "user_id", F.concat_ws(" > ", "path", "topic").alias("path"), F.slice("rest", after, F.size("rest")).alias("rest"))


def frequent_paths(visits: DataFrame, longest: int = 4, percent: int = 1) -> DataFrame:
    """Paths of 2 to ``longest`` topics that at least ``percent`` of 100 ``visits`` (user_id, topics) contain.

    A visit counts once for a path, however often it contains it. Columns: path, length, visits, users, share.
    """
    visits = materialize(visits.select("user_id", "topics"), "visits")
    total = visits.count()
    paths, found = visits.select("user_id", F.lit(None).cast("string").alias("path"), F.col("topics").alias("rest")), []
    for length in range(1, longest + 1):
        paths = _longer(paths)
        counts = paths.groupBy("path").agg(F.count("*").alias("visits"), F.count_distinct("user_id").alias("users"))
        frequent = materialize(counts.where(F.col("visits") * 100 >= total * percent), "paths")
        found.append(frequent.select("path", F.lit(length).alias("length"), "visits", "users", (F.col("visits") / total).alias("share")))
        known = frequent.select("path")
        paths = paths.join(F.broadcast(known) if known.count() <= BROADCAST_PATHS else known, "path", "left_semi")
    return reduce(DataFrame.unionByName, found[1:])


def topic_paths_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return frequent_paths(topic_visits(clean_actions(t.feed_actions), t.posts))


TOPIC_PATHS_SQL = f"""
WITH {CLEAN_ACTIONS_CTE},
w AS (SELECT user_id, day, coalesce(lower(trim(topic)), 'unknown') AS topic,
             row_number() OVER (PARTITION BY user_id, day ORDER BY event_time, action_id) AS n,
             count(*) OVER (PARTITION BY user_id, day) AS views
      FROM clean LEFT JOIN posts USING (post_id) WHERE action = 'view'),
v AS (SELECT * FROM w WHERE views > 1),
one AS (SELECT user_id, day, topic AS path, min(n) AS n FROM v GROUP BY 1, 2, 3),
two AS (SELECT user_id, day, path || ' > ' || topic AS path, min(v.n) AS n FROM one p JOIN v USING (user_id, day) WHERE v.n > p.n GROUP BY 1, 2, 3),
three AS (SELECT user_id, day, path || ' > ' || topic AS path, min(v.n) AS n FROM two p JOIN v USING (user_id, day) WHERE v.n > p.n GROUP BY 1, 2, 3),
four AS (SELECT user_id, day, path || ' > ' || topic AS path, min(v.n) AS n FROM three p JOIN v USING (user_id, day) WHERE v.n > p.n GROUP BY 1, 2, 3),
p AS (SELECT 2 AS length, * FROM two UNION ALL SELECT 3, * FROM three UNION ALL SELECT 4, * FROM four),
t AS (SELECT count(DISTINCT (user_id, day)) AS total FROM v)
SELECT path, length, count(*) AS visits, count(DISTINCT user_id) AS users, count(*)::DOUBLE / any_value(total) AS share
FROM p, t GROUP BY path, length HAVING 100 * count(*) >= any_value(total)
"""

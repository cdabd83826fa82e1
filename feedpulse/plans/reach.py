"""Reach of any period and topic from a small stored table.

Distinct users cannot be added up over days or topics. Sketches of users can be merged and
intersected: one is stored per day and topic, and any period is answered from these, without
reading the log again. With LG_ENTRIES of 14 an estimate is within 5% of the users of both
slices together, more than six standard errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import slice_label
from feedpulse.operators.actions import CLEAN_ACTIONS_CTE, clean_actions, clean_actions_between
from feedpulse.operators.calendar import as_date
from feedpulse.session import materialize, work_dir
from feedpulse.sources.store import read_partitions, replace_days, write_partitions
from feedpulse.sources.tables import Tables

#: Logarithm of the entries of a sketch.
LG_ENTRIES = 14

#: The slice of all users, whatever they saw.
ALL = "all"

SUMMARIES = "slice string, users binary, day date"


def reach_summaries(actions: DataFrame, posts: DataFrame) -> DataFrame:
    """A sketch of the users of every day and slice: all, and each post topic."""
    # Users are summarised per post before topics are joined, so a viral post is one row in the join.
    per_post = actions.groupBy("day", "post_id").agg(F.theta_sketch_agg("user_id", LG_ENTRIES).alias("users"))
    topics = posts.select("post_id", slice_label("topic").alias("topic"))
    labelled = per_post.join(topics, "post_id", "left").select("day", "users", F.coalesce("topic", F.lit("unknown")).alias("topic"))
    slices = F.when(F.col("topic") == ALL, F.array(F.lit(ALL))).otherwise(F.array(F.lit(ALL), F.col("topic")))
    return (labelled.select("day", "users", F.explode(slices).alias("slice")).groupBy("slice", "day")
            .agg(F.theta_union_agg("users", LG_ENTRIES).alias("users")).select("slice", "users", "day"))


def reload_reach(feed: DataFrame, posts: DataFrame, path: str, start, end) -> None:
    """Replace the summaries of the days [start, end) in the table at ``path``."""
    start, end = as_date(start), as_date(end)
    replace_days(reach_summaries(clean_actions_between(feed, start, end), posts), path, start, end)


def default_periods(summaries: DataFrame) -> DataFrame:
    """Every week, from Monday to Monday, with stored days, and the range of all of them: from_day, to_day."""
    monday = F.trunc("day", "week")
    weeks = summaries.select(monday.alias("from_day"), F.date_add(monday, 7).alias("to_day"))
    whole = summaries.agg(F.min("day").alias("from_day"), F.date_add(F.max("day"), 1).alias("to_day"))
    return weeks.union(whole.where("from_day is not null")).distinct()


def reach_overlap(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated users common to two slices in each period; a slice with itself gives its reach."""
    days = periods.select("from_day", "to_day").distinct().where("from_day < to_day").withColumn(
        "day", F.explode(F.sequence("from_day", F.date_sub("to_day", 1))))
    slices = materialize(summaries.join(days, "day").groupBy("from_day", "to_day", "slice").agg(
        F.theta_union_agg("users", LG_ENTRIES).alias("users")), "reach")  # a row per period and topic
    first, second = (slices.select("from_day", "to_day", F.col("slice").alias(f"slice_{x}"), F.col("users").alias(f"users_{x}")) for x in "ab")
    pairs = first.join(second, ["from_day", "to_day"]).where("slice_a <= slice_b")
    common = F.theta_sketch_estimate(F.theta_intersection("users_a", "users_b"))
    return pairs.select("from_day", "to_day", "slice_a", "slice_b", common.cast("long").alias("users_est")).where("users_est > 0")


def reach_overlap_report_job(spark: SparkSession, base: str, periods: list[tuple] | None = None, out: str | None = None) -> DataFrame:
    """Store the summaries of the whole log in ``out`` unless it has some, and answer ``periods`` from there."""
    t = Tables(spark, base)
    path = f"{out or work_dir(spark, 'reach')}/summaries"
    if read_partitions(spark, path, SUMMARIES).isEmpty():
        write_partitions(reach_summaries(clean_actions(t.feed_actions), t.posts), path)
    stored = read_partitions(spark, path, SUMMARIES)
    wanted = default_periods(stored) if periods is None else spark.createDataFrame(
        [(as_date(a), as_date(b)) for a, b in periods], "from_day date, to_day date")
    return reach_overlap(stored, wanted)


#: The exact number of common users, and of those in at least one of both slices.
EXACT_OVERLAP_SQL = f"""
WITH {CLEAN_ACTIONS_CTE},
seen AS (SELECT DISTINCT day, user_id, coalesce(lower(trim(topic)), 'unknown') AS slice FROM clean LEFT JOIN posts USING (post_id)),
slices AS (SELECT * FROM seen WHERE slice <> 'all' UNION SELECT day, user_id, 'all' FROM seen),
periods AS (SELECT DISTINCT CAST(date_trunc('week', day) AS DATE) AS from_day, CAST(date_trunc('week', day) AS DATE) + 7 AS to_day FROM clean
            UNION SELECT min(day), max(day) + 1 FROM clean),
users AS (SELECT DISTINCT from_day, to_day, slice, user_id FROM slices JOIN periods ON day >= from_day AND day < to_day),
sizes AS (SELECT from_day, to_day, slice, count(*) AS n FROM users GROUP BY ALL),
common AS (SELECT a.from_day, a.to_day, a.slice AS slice_a, b.slice AS slice_b, count(*) AS shared
           FROM users a JOIN users b ON a.from_day = b.from_day AND a.to_day = b.to_day AND a.user_id = b.user_id AND a.slice <= b.slice GROUP BY ALL)
SELECT c.*, x.n + y.n - shared AS either FROM common c
JOIN sizes x ON x.from_day = c.from_day AND x.to_day = c.to_day AND x.slice = slice_a
JOIN sizes y ON y.from_day = c.from_day AND y.to_day = c.to_day AND y.slice = slice_b
"""

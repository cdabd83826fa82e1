"""What known incidents cost, measured against the same hours of earlier weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import safe_div
from feedpulse.operators.actions import CLEAN_ACTIONS_CTE, UNIQUE_MESSAGES_CTE, clean_actions, unique_messages
from feedpulse.operators.calendar import resolve_range, utc_timestamp
from feedpulse.sources.tables import Tables


def incident_impact(incidents: DataFrame, actions: DataFrame, messages: DataFrame, first_day, as_of) -> DataFrame:
    """Per incident and metric: the count in its span, and the mean of the spans 1 to 4 weeks earlier.

    Only earlier spans that start on or after ``first_day`` count. Spans are few; each is cut
    into hours, so that events find theirs by a hash join on the hour.
    """
    end = F.least(F.coalesce("ended_at", utc_timestamp(as_of)), utc_timestamp(as_of))
    metrics = F.when(F.col("area") == "feed", F.array(F.lit("view"), F.lit("like"))).otherwise(F.array(F.lit("message")))
    back = F.make_dt_interval(days=F.col("weeks") * 7)
    spans = (incidents.filter(F.col("started_at") < utc_timestamp(as_of))
             .select("incident_id", "started_at", end.alias("end"), F.explode(metrics).alias("kind"))
             .withColumn("weeks", F.explode(F.sequence(F.lit(0), F.lit(4))))
             .select("incident_id", "kind", "weeks", (F.col("started_at") - back).alias("lo"), (F.col("end") - back).alias("hi"))
             .filter((F.col("weeks") == 0) | (F.col("lo") >= utc_timestamp(first_day))))
    hour = lambda c: F.date_trunc("hour", c)
    hours = spans.filter("lo < hi").withColumn("hour", F.explode(F.sequence(hour("lo"), hour("hi"), F.expr("make_dt_interval(0, 1)"))))
    events = actions.select(F.col("action").alias("kind"), F.col("event_time").alias("at")).unionByName(
        messages.select(F.lit("message").alias("kind"), F.col("sent_at").alias("at")))
    counts = (events.withColumn("hour", hour("at")).join(hours, ["kind", "hour"])
              .filter((F.col("at") >= F.col("lo")) & (F.col("at") < F.col("hi")))
              .groupBy("incident_id", "kind", "weeks").agg(F.count(F.lit(1)).alias("n")))
    n = F.coalesce("n", F.lit(0))
    per = spans.join(counts, ["incident_id", "kind", "weeks"], "left").groupBy("incident_id", "kind").agg(
        F.sum(F.when(F.col("weeks") == 0, n)).alias("actual"), F.avg(F.when(F.col("weeks") > 0, n)).alias("expected"))
    lost = F.col("expected") - F.col("actual")
    return per.select("incident_id", F.concat("kind", F.lit("s")).alias("metric"), "actual", "expected",
                      lost.alias("lost"), safe_div(lost, F.col("expected")).alias("lost_share"))


def incident_impact_job(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Impact of all incidents that began before ``as_of``, by default the end of the last day with activity."""
    t = Tables(spark, base)
    first_day, end = resolve_range(t.feed_actions)
    return incident_impact(t.incidents, clean_actions(t.feed_actions), unique_messages(t.message_actions, ["sent_at"]),
                           first_day, as_of or end)


INCIDENT_IMPACT_SQL = f"""
WITH {CLEAN_ACTIONS_CTE}, {UNIQUE_MESSAGES_CTE},
c AS (SELECT min(day)::TIMESTAMPTZ AS first_day, (max(day) + 1)::TIMESTAMPTZ AS as_of FROM clean),
e AS (SELECT action || 's' AS metric, event_time AS ts FROM clean UNION ALL SELECT 'messages' AS metric, sent_at AS ts FROM msgs),
s AS (SELECT incident_id, metric, w, started_at - to_days(CAST(7 * w AS INTEGER)) AS lo,
             least(coalesce(ended_at, as_of), as_of) - to_days(CAST(7 * w AS INTEGER)) AS hi
      FROM incidents, c, range(0, 5) r(w), (VALUES ('feed', 'views'), ('feed', 'likes'), ('messenger', 'messages')) k(area, metric)
      WHERE incidents.area = k.area AND started_at < as_of AND (w = 0 OR started_at - to_days(CAST(7 * w AS INTEGER)) >= first_day)),
n AS (SELECT s.incident_id, s.metric, w, count(e.ts) AS n FROM s LEFT JOIN e ON e.metric = s.metric AND ts >= lo AND ts < hi GROUP BY 1, 2, 3),
p AS (SELECT incident_id, metric, CAST(sum(n) FILTER (WHERE w = 0) AS BIGINT) AS actual, avg(n) FILTER (WHERE w > 0) AS expected FROM n GROUP BY 1, 2)
SELECT *, expected - actual AS lost, CASE WHEN expected <> 0 THEN (expected - actual) / expected END AS lost_share FROM p
"""

"""What an incident has in common: the combination of attributes that fell or rose most against the rest.

"Likes fell on iOS 5.12 in Chile" is found by counting, for every combination of os, app
version, country and source, its actions in the incident and in the day before. A G-test
scores how unlikely the change of its share is, which favours combinations that explain much
over tiny ones that changed by chance; of equal scores the simpler combination comes first.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import slice_label
from feedpulse.operators.actions import CLEAN_ACTIONS_CTE, clean_actions
from feedpulse.operators.calendar import resolve_range, utc_timestamp
from feedpulse.sources.tables import Tables

ATTRIBUTES = ("os", "app_version", "country", "source")


def g_score(inside: Column, inside_before: Column, all_now: Column, all_before: Column) -> Column:
    """2 * sum of O * ln(O / E) over the table of (inside or not, now or before); empty cells add nothing."""
    total, within = all_now + all_before, inside + inside_before
    cells = [(inside, within, all_now), (inside_before, within, all_before),
             (all_now - inside, total - within, all_now), (all_before - inside_before, total - within, all_before)]
    terms = [F.when(seen > 0, seen * F.ln(seen.cast("double") * total / (row.cast("double") * side))).otherwise(0.0) for seen, row, side in cells]
    return 2 * (terms[0] + terms[1] + terms[2] + terms[3])


def incident_counts(incidents: DataFrame, actions: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Actions per incident, metric and values of all attributes: ``now`` in its span, ``before`` in the 24 hours ahead of it."""
    end = F.least(F.coalesce("ended_at", utc_timestamp(as_of)), utc_timestamp(as_of))
    spans = incidents.where((F.col("area") == "feed") & (F.col("started_at") < utc_timestamp(as_of))).select(
        "incident_id", "started_at", end.alias("end"), (F.col("started_at") - F.make_dt_interval(days=F.lit(1))).alias("lo"))
    # Incidents are few; cut into hours, they are joined by equal hours.
    hour = lambda c: F.date_trunc("hour", c)
    hours = spans.withColumn("hour", F.explode(F.sequence(hour("lo"), hour(F.greatest("end", "started_at")), F.expr("make_dt_interval(0, 1)"))))
    at = F.col("event_time")
    now = at >= F.col("started_at")
    found = actions.withColumn("hour", hour("event_time")).join(F.broadcast(hours), "hour").where(
        (at >= F.col("lo")) & (at < F.greatest("end", "started_at")))
    # One row per user before the join with users, so nobody's activity drives it.
    per_user = found.groupBy("incident_id", F.concat("action", F.lit("s")).alias("metric"), "user_id", "os", "app_version", "source").agg(
        F.count_if(now).alias("now"), F.count_if(~now).alias("before"))
    labelled = per_user.join(users.select("user_id", slice_label("country").alias("country")), "user_id", "left")
    known = [F.coalesce(name, F.lit("unknown")).alias(name) for name in ATTRIBUTES]
    return labelled.groupBy("incident_id", "metric", *known).agg(F.sum("now").alias("now"), F.sum("before").alias("before"))


def incident_causes(counts: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` combinations per incident, metric and direction, from the counts of ``incident_counts``."""
    keys = ["incident_id", "metric"]
    fixed = [list(chosen) for size in range(len(ATTRIBUTES) + 1) for chosen in combinations(ATTRIBUTES, size)]
    sets = [[F.col(name) for name in keys + chosen] for chosen in fixed]
    sums = counts.groupingSets(sets, *keys, *ATTRIBUTES).agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    size = sum((F.col(name).isNotNull().cast("int") for name in ATTRIBUTES), F.lit(0))
    whole = Window.partitionBy(*keys)
    total = lambda name: F.max(F.when(F.col("fixed") == 0, F.col(name))).over(whole)
    shares = (sums.withColumn("fixed", size).withColumns({"all_now": total("now"), "all_before": total("before")})
              .where("fixed > 0 and all_now > 0 and all_before > 0"))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    change = exact("now") * exact("all_before") - exact("before") * exact("all_now")
    scored = shares.where(change != 0).withColumns({
        "direction": F.when(change < 0, "down").otherwise("up"),
        "expected": F.col("before").cast("double") * F.col("all_now") / F.col("all_before"),
        "score": g_score(F.col("now"), F.col("before"), F.col("all_now"), F.col("all_before"))})
    best = Window.partitionBy(*keys, "direction").orderBy(F.desc("score"), "fixed", *(F.col(name).asc_nulls_last() for name in ATTRIBUTES))
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select(*keys, "direction", "rank", *ATTRIBUTES, F.col("now").alias("actual"), "expected", "score"))


def incident_causes_job(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Causes of all feed incidents that began before ``as_of``, by default the end of the last day with activity."""
    t = Tables(spark, base)
    as_of = as_of or resolve_range(t.feed_actions)[1]
    return incident_causes(incident_counts(t.incidents, clean_actions(t.feed_actions), t.app_users, as_of))


INCIDENT_CAUSES_SQL = f"""
WITH {CLEAN_ACTIONS_CTE},
c AS (SELECT (max(day) + 1)::TIMESTAMPTZ AS as_of FROM clean),
s AS (SELECT incident_id, started_at, least(coalesce(ended_at, as_of), as_of) AS ends FROM incidents, c WHERE area = 'feed' AND started_at < as_of),
u AS (SELECT user_id, lower(trim(country)) AS country FROM app_users),
a AS (SELECT incident_id, action || 's' AS metric, coalesce(os, 'unknown') AS os, coalesce(app_version, 'unknown') AS app_version,
             coalesce(country, 'unknown') AS country, coalesce(source, 'unknown') AS source, event_time >= started_at AS inside
      FROM s JOIN clean ON event_time >= started_at - INTERVAL 1 DAY AND event_time < greatest(ends, started_at) LEFT JOIN u USING (user_id)),
t AS (SELECT incident_id, metric, count(*) FILTER (WHERE inside) AS s, count(*) FILTER (WHERE NOT inside) AS b FROM a GROUP BY 1, 2),
g AS (SELECT incident_id, metric, os, app_version, country, source, count(*) FILTER (WHERE inside) AS x, count(*) FILTER (WHERE NOT inside) AS y,
             4 - grouping(os) - grouping(app_version) - grouping(country) - grouping(source) AS fixed
      FROM a GROUP BY incident_id, metric, CUBE (os, app_version, country, source)),
k AS (SELECT g.*, s, b, CAST(x AS DOUBLE) * b - CAST(y AS DOUBLE) * s AS change, y * s / b AS expected,
             2 * (CASE WHEN x > 0 THEN x * ln(x * (s + b) / (CAST(x + y AS DOUBLE) * s)) ELSE 0 END
                + CASE WHEN y > 0 THEN y * ln(y * (s + b) / (CAST(x + y AS DOUBLE) * b)) ELSE 0 END
                + CASE WHEN s > x THEN (s - x) * ln((s - x) * (s + b) / (CAST(s + b - x - y AS DOUBLE) * s)) ELSE 0 END
                + CASE WHEN b > y THEN (b - y) * ln((b - y) * (s + b) / (CAST(s + b - x - y AS DOUBLE) * b)) ELSE 0 END) AS score
      FROM g JOIN t USING (incident_id, metric) WHERE fixed > 0 AND s > 0 AND b > 0),
r AS (SELECT *, CASE WHEN change < 0 THEN 'down' ELSE 'up' END AS direction,
             row_number() OVER (PARTITION BY incident_id, metric, change < 0
                                ORDER BY score DESC, fixed, os NULLS LAST, app_version NULLS LAST, country NULLS LAST, source NULLS LAST) AS rank
      FROM k WHERE change <> 0)
SELECT incident_id, metric, direction, CAST(rank AS INTEGER) AS rank, os, app_version, country, source, x AS actual, expected, score FROM r WHERE rank <= 3
"""

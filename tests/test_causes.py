"""Causes of incidents against DuckDB, and with a fault planted in one combination."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedpulse.operators.actions import clean_actions
from feedpulse.plans import causes
from feedpulse.sources.tables import Tables
from oracle import check
from table_folders import data_dir


def test_matches_sql(spark):
    assert check(causes.incident_causes_job(spark, data_dir()), causes.INCIDENT_CAUSES_SQL, data_dir()) > 0


def test_planted_fault_comes_first(spark):
    """For three hours, 95 of 100 views of one os, version and country are lost."""
    t = Tables(spark, data_dir("sf0.1"))
    started, ended = F.lit("2026-02-24 12:00").cast("timestamp"), F.lit("2026-02-24 15:00").cast("timestamp")
    countries = t.app_users.select("user_id", F.lower(F.trim("country")).alias("country"))
    actions = clean_actions(t.feed_actions).join(countries, "user_id", "left")
    busiest = actions.where("os is not null and country is not null").groupBy("os", "app_version", "country").count().orderBy(F.desc("count")).first()
    hit = F.col("event_time").between(started, ended) & (F.col("os") == busiest["os"]) & (F.col("app_version") == busiest["app_version"]) & (
        F.col("country") == busiest["country"]) & (F.pmod("action_id", F.lit(20)) > 0)
    left = actions.where(~F.coalesce(hit, F.lit(False))).drop("country")
    incidents = spark.range(1).select(F.lit(1).alias("incident_id"), F.lit("feed").alias("area"), started.alias("started_at"), ended.alias("ended_at"))
    found = causes.incident_causes(causes.incident_counts(incidents, left, t.app_users, "2026-03-01")).where(
        "metric = 'views' and direction = 'down' and rank = 1").first()
    assert (found["os"], found["app_version"], found["country"], found["source"]) == (busiest["os"], busiest["app_version"], busiest["country"], None)
    assert found["actual"] < 0.2 * found["expected"]

"""Data-quality monitoring of the raw logs and the user dimension.

These jobs describe the raw data as delivered (repeats, NULLs, bad labels, clock
problems, arrival delays) so that cleaning rules, watermarks and reload windows
can be sized from facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import FEED_KINDS, norm_label, safe_div, slice_label, utc_day
from feedpulse.operators.actions import first_per_key
from feedpulse.operators.quantiles import exact_percentiles
from feedpulse.sources.collector import COLLECTOR_PARSED_CTE, parse_collector_lines
from feedpulse.sources.tables import Tables


# ------------------------------------------------------ daily feed quality

def data_quality_daily(feed: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Per arrival day: rows, repeats, NULLs, bad and odd labels, clock problems, late rows."""
    e, r = F.col("event_time"), F.col("received_at")
    n = norm_label("action")
    week = F.make_dt_interval(F.lit(max_delay_days))
    hour = F.make_dt_interval(F.lit(0), F.lit(1))
    per_day = feed.groupBy(utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(e.isNull()).alias("null_event_time"),
        F.count_if(F.col("os").isNull()).alias("null_os"),
        F.count_if(F.col("action").isNull() | ~n.isin(*FEED_KINDS)).alias("bad_action"),
        F.count_if(~F.col("action").isin(*FEED_KINDS) & n.isin(*FEED_KINDS)).alias("odd_action"),
        F.count_if((e > r) | (e < r - week)).alias("clock_off"),
        F.count_if((e >= r - week) & (e < r - hour)).alias("late"))
    firsts = (feed.groupBy("action_id").agg(F.min("received_at").alias("first"))
              .groupBy(utc_day("first").alias("day")).agg(F.count(F.lit(1)).alias("firsts")))
    out = per_day.join(firsts, "day", "left")
    return out.select("day", "rows",
                      (F.col("rows") - F.coalesce("firsts", F.lit(0))).alias("repeats"),
                      "null_user", "null_event_time", "null_os", "bad_action", "odd_action",
                      "clock_off", "late")


def data_quality_daily_job(spark: SparkSession, base: str) -> DataFrame:
    return data_quality_daily(Tables(spark, base).feed_actions)


DATA_QUALITY_DAILY_SQL = """
WITH f AS (SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS day FROM feed_actions),
firsts AS (SELECT CAST(timezone('UTC', min(received_at)) AS DATE) AS day FROM feed_actions GROUP BY action_id),
fc AS (SELECT day, count(*) AS firsts FROM firsts GROUP BY 1)
SELECT day, count(*) AS rows, count(*) - any_value(coalesce(fc.firsts, 0)) AS repeats,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user,
       count(*) FILTER (WHERE event_time IS NULL) AS null_event_time,
       count(*) FILTER (WHERE os IS NULL) AS null_os,
       count(*) FILTER (WHERE action IS NULL OR lower(trim(action)) NOT IN ('view', 'like')) AS bad_action,
       count(*) FILTER (WHERE action NOT IN ('view', 'like') AND lower(trim(action)) IN ('view', 'like')) AS odd_action,
       count(*) FILTER (WHERE event_time > received_at OR event_time < received_at - INTERVAL 7 DAY) AS clock_off,
       count(*) FILTER (WHERE event_time >= received_at - INTERVAL 7 DAY
                        AND event_time < received_at - INTERVAL 1 HOUR) AS late
FROM f LEFT JOIN fc USING (day) GROUP BY day
"""


# --------------------------------------------------------- ingestion lag

def ingestion_lag_report(feed: DataFrame) -> DataFrame:
    """Arrival delay percentiles per event day and os, exact, from the first arrival."""
    ok = feed.filter(F.col("event_time").isNotNull() & (F.col("event_time") <= F.col("received_at")))
    first = first_per_key(ok.select("action_id", "event_time", "received_at", "os"),
                          ["action_id"], [F.col("received_at")])
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    rows = first.select(utc_day("event_time").alias("day"), slice_label("os").alias("os"),
                        delay.alias("delay"))
    pct = exact_percentiles(rows, ["day", "os"], "delay", {"p50": 0.5, "p95": 0.95, "p99": 0.99},
                            extra=(F.max("delay").alias("max_delay"),
                                   (F.sum(F.when(F.col("delay") > 3600, F.col("_n")).otherwise(0)) / F.sum("_n")).alias("late_share")))
    return pct.select(
        "day", "os", F.col("_n").alias("actions"), "p50", "p95", "p99", "max_delay", "late_share")


def ingestion_lag_report_job(spark: SparkSession, base: str) -> DataFrame:
    return ingestion_lag_report(Tables(spark, base).feed_actions)


INGESTION_LAG_REPORT_SQL = """
WITH a AS (SELECT * FROM feed_actions WHERE event_time IS NOT NULL AND event_time <= received_at
           QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY received_at) = 1),
d AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, coalesce(lower(trim(os)), 'unknown') AS os,
             (epoch_us(received_at) - epoch_us(event_time)) / 1000000.0 AS delay FROM a)
SELECT day, os, count(*) AS actions, quantile_cont(delay, 0.5) AS p50, quantile_cont(delay, 0.95) AS p95,
       quantile_cont(delay, 0.99) AS p99, max(delay) AS max_delay,
       avg(CASE WHEN delay > 3600 THEN 1.0 ELSE 0.0 END) AS late_share
FROM d GROUP BY 1, 2
"""


# ------------------------------------------------------ user dimension audit

def user_dimension_audit(users: DataFrame) -> DataFrame:
    """Per country: missing and impossible values and spellings of city names."""
    country = F.coalesce(F.trim("country"), F.lit("unknown"))
    age = F.col("age")
    return users.groupBy(country.alias("country")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("gender").isNull()).alias("null_gender"),
        F.count_if(age.isNull()).alias("null_age"),
        F.count_if(F.col("city").isNull()).alias("null_city"),
        F.count_if(age.isNotNull() & ((age < 13) | (age > 90))).alias("bad_age"),
        F.count_if(F.col("city") != F.trim("city")).alias("padded_city"),
        F.count_distinct("city").alias("city_spellings"),
        F.count_distinct(norm_label("city")).alias("city_names"))


def user_dimension_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return user_dimension_audit(Tables(spark, base).app_users)


USER_DIMENSION_AUDIT_SQL = """
SELECT coalesce(trim(country), 'unknown') AS country, count(*) AS users,
       count(*) FILTER (WHERE gender IS NULL) AS null_gender, count(*) FILTER (WHERE age IS NULL) AS null_age,
       count(*) FILTER (WHERE city IS NULL) AS null_city,
       count(*) FILTER (WHERE age IS NOT NULL AND (age < 13 OR age > 90)) AS bad_age,
       count(*) FILTER (WHERE city <> trim(city)) AS padded_city,
       count(DISTINCT city) AS city_spellings, count(DISTINCT lower(trim(city))) AS city_names
FROM app_users GROUP BY 1
"""


# ---------------------------------------------------- collector health

def collector_quality_hourly(lines: DataFrame) -> DataFrame:
    """Per host and arrival hour: lines, bad lines, empty lines, repeated ids, bad share."""
    parsed = parse_collector_lines(lines)
    # Good lines are ranked within their action id; bad lines are keyed by their own
    # line_id, so lines without an id never share one window partition.
    key = F.when(F.col("good"), F.col("action_id")).otherwise(F.col("line_id"))
    order = Window.partitionBy("good", key).orderBy("received_at", "line_id")
    marked = parsed.withColumn("seen", F.row_number().over(order))
    per = marked.groupBy("host", F.date_trunc("hour", "received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("good")).alias("bad"),
        F.count_if(F.trim("line") == "").alias("empty"),
        F.count_if(F.col("good") & (F.col("seen") > 1)).alias("repeats"))
    return per.withColumn("bad_share", safe_div(F.col("bad"), F.col("lines")))


def collector_quality_hourly_job(spark: SparkSession, base: str) -> DataFrame:
    return collector_quality_hourly(Tables(spark, base).collector_lines)


COLLECTOR_QUALITY_HOURLY_SQL = f"""
WITH {COLLECTOR_PARSED_CTE},
g AS (SELECT line_id, row_number() OVER (PARTITION BY json_extract(line, '$.id')::BIGINT
                                         ORDER BY received_at, line_id) AS seen
      FROM p WHERE reason IS NULL)
SELECT host, date_trunc('hour', received_at) AS hour, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS bad, count(*) FILTER (WHERE trim(line) = '') AS empty,
       count(*) FILTER (WHERE seen > 1) AS repeats,
       (count(*) FILTER (WHERE reason IS NOT NULL))::DOUBLE / count(*) AS bad_share
FROM p LEFT JOIN g USING (line_id) GROUP BY 1, 2
"""

"""Repeatable ETL into day-partitioned tables.

Every load is a pure function of its input and parameters, written with dynamic
partition overwrite, so running it twice, or in halves, leaves the same storage.
Jobs return what they stored, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import (
    FEED_KINDS, age_band, canonical_os, clock_ok, norm_label, utc_day)
from feedpulse.operators.actions import CLEAN_ACTIONS_CTE, actions_in_range, clean_actions, clean_actions_between, first_per_key
from feedpulse.operators.calendar import as_date, resolve_range, utc_timestamp
from feedpulse.session import work_dir
from feedpulse.sources.collector import COLLECTOR_PARSED_CTE, parse_collector_lines
from feedpulse.sources.store import (
    partition_counts, read_partitions, read_small, replace_days, write_partitions, write_small)
from feedpulse.sources.tables import SCHEMAS, Tables

FEED_COLUMNS = ["action_id", "user_id", "post_id", "action", "event_time", "received_at", "os",
                "source", "app_version"]
CLEAN_SCHEMA = T.StructType(SCHEMAS["feed_actions"].fields + [T.StructField("day", T.DateType())])
STORED_ROWS_SCHEMA = T.StructType(SCHEMAS["feed_actions"].fields + [
    T.StructField("reason", T.StringType()), T.StructField("os_raw", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("day", T.DateType())])
STORED_CLEAN_SCHEMA = T.StructType(SCHEMAS["feed_actions"].fields + [
    T.StructField("os_raw", T.StringType()), T.StructField("day", T.DateType())])


# ------------------------------------------------------------ clean feed

def reject_reason(max_delay_days: int = 7) -> F.Column:
    """Why a raw feed row is unusable, NULL for a usable row."""
    e, r = F.col("event_time"), F.col("received_at")
    return (F.when(F.col("user_id").isNull(), "null_user")
            .when(e.isNull(), "null_event_time")
            .when(F.col("action").isNull(), "null_action")
            .when(~norm_label("action").isin(*FEED_KINDS), "bad_action")
            .when(e > r, "event_after_arrival")
            .when(~clock_ok(e, r, max_delay_days), "too_old"))


def mark_feed_rows(feed: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Every raw row with its reject ``reason``, whether it is its action's kept
    row (``_keep``) and whether its action has any usable row (``_has_ok``).

    One window over each action_id (usable rows first, then by arrival) decides
    both, so cleaning is a single shuffle of the log.
    """
    ok = F.col("reason").isNull()
    per_action = Window.partitionBy("action_id")
    first = per_action.orderBy(ok.desc(), F.col("received_at"))
    return (feed.withColumn("reason", reject_reason(max_delay_days))
            .withColumn("_keep", ok & (F.row_number().over(first) == 1))
            .withColumn("_has_ok", F.max(ok.cast("int")).over(per_action) == 1))


def clean_feed_actions(feed: DataFrame, max_delay_days: int = 7) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(clean, rejects, stats) of a raw feed delivery log.

    clean: one row per action_id with a usable row, its earliest such row.
    rejects: unusable rows of action ids that kept no row, with a reason.
    stats: one row with input rows, clean rows, rejects and dropped repeats.
    """
    marked = mark_feed_rows(feed, max_delay_days)
    clean = marked.filter("_keep").select(
        "action_id", "user_id", "post_id", norm_label("action").alias("action"), "event_time",
        "received_at", canonical_os("os").alias("os"), "source", "app_version",
        utc_day("event_time").alias("day"))
    rejects = marked.filter(~F.col("_has_ok")).drop("_keep", "_has_ok")
    kind = F.when(F.col("_keep"), "clean").when(~F.col("_has_ok"), "rejected").otherwise("repeat")
    stats = (marked.groupBy().agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(kind == "clean").alias("clean"),
        F.count_if(kind == "rejected").alias("rejected"), F.count_if(kind == "repeat").alias("repeats")))
    return clean, rejects, stats


def clean_and_rejected_rows(feed: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Kept and rejected rows of a feed log in one frame with a ``kind`` column.

    Kept rows have normalised labels; rejected rows stay as delivered with
    their reason. ``os_raw`` keeps the delivered os text of every row. ``day`` is the event
    day of a kept row and the arrival day of a rejected one, whose clock may be years off.
    """
    marked = mark_feed_rows(feed, max_delay_days)
    keep = F.col("_keep")
    return marked.filter(keep | ~F.col("_has_ok")).select(
        F.when(keep, "clean").otherwise("rejected").alias("kind"),
        "action_id", "user_id", "post_id",
        F.when(keep, norm_label("action")).otherwise(F.col("action")).alias("action"),
        "event_time", "received_at",
        F.when(keep, canonical_os("os")).otherwise(F.col("os")).alias("os"),
        "source", "app_version", "reason", F.col("os").alias("os_raw"),
        utc_day(F.when(keep, F.col("event_time")).otherwise(F.col("received_at"))).alias("day"))


def write_clean_rows(spark: SparkSession, feed: DataFrame, out: str, max_delay_days: int = 7,
                     counts: Observation | None = None) -> DataFrame:
    """Clean ``feed`` in one pass into ``out``/rows (partitioned by kind and day)
    and return the stored clean table (day partitions, with ``os_raw``)."""
    rows = clean_and_rejected_rows(feed, max_delay_days)
    if counts is not None:
        rows = rows.observe(counts, F.count_if(F.col("kind") == "clean").alias("clean"),
                            F.count_if(F.col("kind") == "rejected").alias("rejected"))
    write_partitions(rows, f"{out}/rows", ["kind", "day"])
    return read_partitions(spark, f"{out}/rows/kind=clean", STORED_CLEAN_SCHEMA)


def clean_feed_actions_job(spark: SparkSession, base: str, out: str | None = None,
                           max_delay_days: int = 7) -> DataFrame:
    """Clean the feed log in one pass into ``out``/rows, partitioned by kind and day.

    ``out``/rows/kind=clean is the clean table (partitioned by day) and
    ``out``/rows/kind=rejected holds rejected rows as delivered with their
    reason; ``out``/stats has the row accounting. Returns the clean table.
    """
    out = out or work_dir(spark, "clean_feed_actions")
    feed = Tables(spark, base).feed_actions
    counts = Observation("clean_feed_actions")
    clean = write_clean_rows(spark, feed, out, max_delay_days, counts)
    total = feed.count()
    n_clean, n_rejected = counts.get["clean"], counts.get["rejected"]
    spark.createDataFrame([(total, n_clean, n_rejected, total - n_clean - n_rejected)],
                          "rows bigint, clean bigint, rejected bigint, repeats bigint") \
        .write.mode("overwrite").parquet(f"{out}/stats")
    return clean.select(*FEED_COLUMNS, "day")


CLEAN_FEED_ACTIONS_SQL = f"""
WITH {CLEAN_ACTIONS_CTE}
SELECT action_id, user_id, post_id, action, event_time, received_at, os, source, app_version, day FROM clean
"""


# -------------------------------------------------------------- extract

def extract_feed_by_arrival(feed: DataFrame, start, end) -> DataFrame:
    """Every raw row that arrived in [start, end), unchanged, with its event day.

    The filter is on the stored arrival column, so it reaches the Parquet scan
    as a pushed-down predicate and row groups outside the window are skipped.
    """
    lo, hi = utc_timestamp(start), utc_timestamp(end)
    return (feed.filter((F.col("received_at") >= lo) & (F.col("received_at") < hi))
            .select(*FEED_COLUMNS, utc_day("event_time").alias("event_day")))


def extract_feed_by_arrival_job(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Without an arrival window, the one that spans every arrival of the log."""
    feed = Tables(spark, base).feed_actions
    if start is None or end is None:
        seen = feed.agg(F.min(utc_day("received_at")).alias("lo"), F.max(utc_day("received_at")).alias("hi")).first()
        if seen["lo"] is None:
            return feed.limit(0).select(*FEED_COLUMNS, utc_day("event_time").alias("event_day"))
        start, end = start or seen["lo"], end or seen["hi"] + dt.timedelta(days=1)
    return extract_feed_by_arrival(feed, start, end)


EXTRACT_FEED_BY_ARRIVAL_SQL = """
SELECT action_id, user_id, post_id, action, event_time, received_at, os, source, app_version,
       CAST(timezone('UTC', event_time) AS DATE) AS event_day
FROM feed_actions WHERE received_at IS NOT NULL
"""


# ------------------------------------------------------- partition load

def etl_load_partitions(spark: SparkSession, feed: DataFrame, start, end, target: str) -> DataFrame:
    """Load the clean actions of days [start, end) into ``target``; rows per loaded day, read back."""
    s, e = as_date(start), as_date(end)
    replace_days(clean_actions_between(feed, s, e).select(*FEED_COLUMNS, "day"), target, s, e)
    stored = read_partitions(spark, target, CLEAN_SCHEMA)
    return (stored.filter((F.col("day") >= F.lit(s)) & (F.col("day") < F.lit(e)))
            .groupBy("day").agg(F.count(F.lit(1)).alias("rows")))


def etl_load_partitions_job(spark: SparkSession, base: str, start=None, end=None,
                            target: str | None = None) -> DataFrame:
    feed = Tables(spark, base).feed_actions
    s, e = resolve_range(feed, start, end)
    return etl_load_partitions(spark, feed, s, e, target or work_dir(spark, "feed_clean"))


ETL_LOAD_PARTITIONS_SQL = f"""
WITH {CLEAN_ACTIONS_CTE}
SELECT day, count(*) AS rows FROM clean GROUP BY day
"""


# --------------------------------------------------------- late backfill

DAILY_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("dau", T.LongType()),
                             T.StructField("views", T.LongType()), T.StructField("likes", T.LongType())])


def late_data_backfill(feed: DataFrame, prev_cutoff, cutoff) -> DataFrame:
    """Event days with actions that arrived late in [prev_cutoff, cutoff), rebuilt.

    An action arrives at its earliest valid delivery. It is late when that lies
    in the window and its event day is before the day of ``prev_cutoff``.
    """
    lo, hi = utc_timestamp(prev_cutoff), utc_timestamp(cutoff)
    actions = clean_actions(feed).filter(F.col("received_at") < hi)
    return (actions.filter(F.col("day") < F.to_date(lo)).groupBy("day")
            .agg(F.count_if(F.col("received_at") >= lo).alias("late_actions"), F.count_distinct("user_id").alias("dau"),
                 F.count_if(F.col("action") == "view").alias("views"), F.count_if(F.col("action") == "like").alias("likes"))
            .filter("late_actions > 0"))


def late_data_backfill_job(spark: SparkSession, base: str, prev_cutoff=None, cutoff=None,
                           target: str | None = None) -> DataFrame:
    """Rebuild late days into ``target``/daily and record the cutoff for the next run.

    Without arguments the cutoff is the end of the data's last day and the
    previous cutoff is the one recorded by the last run, else a week earlier.
    """
    feed = Tables(spark, base).feed_actions
    target = target or work_dir(spark, "feed_daily")
    if cutoff is None:
        cutoff = resolve_range(feed)[1]
    if prev_cutoff is None:
        seen = read_small(spark, f"{target}/_cutoff", "cutoff timestamp")
        prev_cutoff = seen[0]["cutoff"] if seen else as_date(cutoff) - dt.timedelta(days=7)
    result = late_data_backfill(feed, prev_cutoff, cutoff)
    write_partitions(result.select("day", "dau", "views", "likes"), f"{target}/daily")
    cut = cutoff if isinstance(cutoff, dt.datetime) else dt.datetime.combine(as_date(cutoff), dt.time())
    write_small(spark, [(cut,)], "cutoff timestamp", f"{target}/_cutoff")
    return result


LATE_DATA_BACKFILL_SQL = f"""
WITH {CLEAN_ACTIONS_CTE},
c AS (SELECT (max(day) + 1)::TIMESTAMPTZ AS cutoff, (max(day) - 6)::TIMESTAMPTZ AS prev FROM clean),
a AS (SELECT clean.* FROM clean, c WHERE received_at < c.cutoff),
late AS (SELECT day, count(*) AS late_actions FROM a, c
         WHERE received_at >= c.prev AND day < CAST(timezone('UTC', c.prev) AS DATE) GROUP BY day),
r AS (SELECT day, count(DISTINCT user_id) AS dau, count(*) FILTER (WHERE action = 'view') AS views,
             count(*) FILTER (WHERE action = 'like') AS likes FROM a WHERE day IN (SELECT day FROM late) GROUP BY day)
SELECT day, late_actions, dau, views, likes FROM late JOIN r USING (day)
"""


# ------------------------------------------------------ collector ingest

COLLECTOR_SCHEMA = T.StructType([
    T.StructField("action_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()), T.StructField("action", T.StringType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("line_id", T.LongType()), T.StructField("day", T.DateType())])


def collector_rows(lines: DataFrame) -> DataFrame:
    """Kept action rows and quarantined lines of the collector log in one frame.

    A good line is kept when it is the first of its action id (earliest
    received_at, then lowest line_id). Bad lines are keyed by their own line_id,
    so lines without an id never pile up in one window partition. ``kind`` is
    ``action`` or ``quarantine``; ``day`` is the event day of an action and the
    arrival day of a quarantined line.
    """
    parsed = parse_collector_lines(lines)
    key = F.when(F.col("good"), F.col("action_id")).otherwise(F.col("line_id"))
    w = Window.partitionBy("good", key).orderBy("received_at", "line_id")
    ranked = parsed.withColumn("_first", F.row_number().over(w) == 1)
    kept = ranked.filter(~F.col("good") | F.col("_first"))
    good = F.col("good")
    return kept.select(
        F.when(good, "action").otherwise("quarantine").alias("kind"),
        F.when(good, F.col("action_id")).alias("action_id"), F.when(good, F.col("user_id")).alias("user_id"),
        F.when(good, F.col("post_id")).alias("post_id"), F.when(good, F.col("action")).alias("action"),
        F.when(good, F.col("event_time")).alias("event_time"), "received_at", "line_id",
        F.when(~good, F.col("host")).alias("host"), F.when(~good, F.col("line")).alias("line"), "reason",
        F.when(good, utc_day("event_time")).otherwise(utc_day("received_at")).alias("day"))


def ingest_collector_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(actions, quarantine): one typed row per action id from good lines, and bad lines with a reason."""
    rows = collector_rows(lines)
    actions = rows.filter(F.col("kind") == "action").select(*COLLECTOR_SCHEMA.fieldNames())
    quarantine = rows.filter(F.col("kind") == "quarantine").select("line_id", "received_at", "host", "line",
                                                                   "reason")
    return actions, quarantine


def ingest_collector_lines_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Parse the collector log in one pass into ``out``/rows, partitioned by kind and day.

    ``out``/rows/kind=action is the clean action table (by event day) and
    ``out``/rows/kind=quarantine holds bad lines with a reason (by arrival day).
    """
    out = out or work_dir(spark, "collector_ingest")
    write_partitions(collector_rows(Tables(spark, base).collector_lines), f"{out}/rows", ["kind", "day"])
    return read_partitions(spark, f"{out}/rows/kind=action", COLLECTOR_SCHEMA)


# ---------------------------------------------------------- user-day ETL

USER_DAY_COLUMNS = ["day", "user_id", "views", "likes", "messages_sent", "messages_received", "users_sent",
                    "users_received", "gender", "age_band", "os"]


def etl_user_day_metrics(actions: DataFrame, messages: DataFrame, users: DataFrame, start, end) -> DataFrame:
    """Per day and active user: feed and messenger activity with demographics."""
    s, e = as_date(start), as_date(end)

    def in_range(c):
        return (c >= F.lit(s)) & (c < F.lit(e))

    zero = F.lit(0).cast("bigint")
    feed = (actions.filter(in_range(F.col("day")))
            .groupBy("day", "user_id").agg(F.count_if(F.col("action") == "view").alias("views"),
                                           F.count_if(F.col("action") == "like").alias("likes")))
    msgs = (messages.select("message_id", "sender_id", "receiver_id", utc_day("sent_at").alias("day"))
            .distinct().filter(in_range(F.col("day"))))
    sent = msgs.groupBy("day", F.col("sender_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("messages_sent"), F.count_distinct("receiver_id").alias("users_sent"))
    got = msgs.groupBy("day", F.col("receiver_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("messages_received"), F.count_distinct("sender_id").alias("users_received"))
    metrics = ["views", "likes", "messages_sent", "messages_received", "users_sent", "users_received"]

    def padded(df):
        return df.select("day", "user_id", *[F.col(m).cast("bigint") if m in df.columns else zero.alias(m)
                                              for m in metrics])

    rows = (padded(feed).unionByName(padded(sent)).unionByName(padded(got))
            .groupBy("day", "user_id").agg(*[F.sum(m).cast("bigint").alias(m) for m in metrics]))
    dims = users.select("user_id", norm_label("gender").alias("gender"), age_band("age").alias("age_band"),
                        norm_label("os").alias("os"))
    return (rows.join(dims, "user_id", "left")
            .select(*USER_DAY_COLUMNS[:8], "gender", F.coalesce("age_band", F.lit("unknown")).alias("age_band"),
                    "os"))


USER_DAY_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType())]
    + [T.StructField(m, T.LongType()) for m in USER_DAY_COLUMNS[2:8]]
    + [T.StructField(c, T.StringType()) for c in ("gender", "age_band", "os")]
    + [T.StructField("day", T.DateType())])


def etl_user_day_metrics_job(spark: SparkSession, base: str, start=None, end=None,
                             target: str | None = None) -> DataFrame:
    """Load user-day rows of [start, end) into ``target`` by day and return them from storage."""
    t = Tables(spark, base)
    feed = t.feed_actions
    actions, s, e = actions_in_range(feed, start, end)
    target = target or work_dir(spark, "user_day")
    rows = etl_user_day_metrics(actions, t.message_actions, t.app_users, s, e)
    replace_days(rows, target, s, e)
    stored = read_partitions(spark, target, USER_DAY_SCHEMA)
    return stored.filter((F.col("day") >= F.lit(s)) & (F.col("day") < F.lit(e))).select(*USER_DAY_COLUMNS)


ETL_USER_DAY_METRICS_SQL = f"""
WITH {CLEAN_ACTIONS_CTE},
f AS (SELECT day, user_id, count(*) FILTER (WHERE action = 'view') AS views,
             count(*) FILTER (WHERE action = 'like') AS likes FROM clean GROUP BY 1, 2),
m AS (SELECT DISTINCT message_id, sender_id, receiver_id, CAST(timezone('UTC', sent_at) AS DATE) AS day
      FROM message_actions),
s AS (SELECT day, sender_id AS user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
      FROM m GROUP BY 1, 2),
g AS (SELECT day, receiver_id AS user_id, count(*) AS messages_received,
             count(DISTINCT sender_id) AS users_received FROM m GROUP BY 1, 2),
span AS (SELECT min(day) AS lo, max(day) + 1 AS hi FROM clean),
k AS (SELECT DISTINCT day, user_id FROM (SELECT day, user_id FROM f UNION ALL SELECT day, user_id FROM s
      UNION ALL SELECT day, user_id FROM g), span WHERE day >= span.lo AND day < span.hi)
SELECT k.day, k.user_id, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
       coalesce(messages_sent, 0) AS messages_sent, coalesce(messages_received, 0) AS messages_received,
       coalesce(users_sent, 0) AS users_sent, coalesce(users_received, 0) AS users_received,
       lower(trim(u.gender)) AS gender,
       CASE WHEN u.age IS NULL OR u.age < 13 OR u.age > 90 THEN 'unknown' WHEN u.age <= 17 THEN '13-17'
            WHEN u.age <= 24 THEN '18-24' WHEN u.age <= 34 THEN '25-34' WHEN u.age <= 44 THEN '35-44'
            WHEN u.age <= 54 THEN '45-54' ELSE '55+' END AS age_band,
       lower(trim(u.os)) AS os
FROM k LEFT JOIN f USING (day, user_id) LEFT JOIN s USING (day, user_id) LEFT JOIN g USING (day, user_id)
LEFT JOIN app_users u ON u.user_id = k.user_id
"""


# ------------------------------------------------------------ slice mart

MART_DIMENSIONS = ("os", "gender", "age_band")
MART_MEASURES = ("views", "likes", "messages_sent", "messages_received", "users_sent", "users_received")


def etl_slice_mart(user_days: DataFrame, dims=MART_DIMENSIONS) -> DataFrame:
    """Per day, dimension and value: user-day rows and summed activity (grouping sets)."""
    filled = user_days.select("day", *[F.coalesce(F.col(d), F.lit("unknown")).alias(d) for d in dims],
                              *MART_MEASURES)
    grouped = filled.groupingSets([["day", d] for d in dims], "day", *dims).agg(
        F.count(F.lit(1)).alias("users"), *[F.sum(m).cast("bigint").alias(m) for m in MART_MEASURES],
        *[F.grouping(d).alias(f"_g_{d}") for d in dims])
    dim_name = F.lit(None).cast("string")
    dim_value = F.lit(None).cast("string")
    for d in dims:
        dim_name = F.when(F.col(f"_g_{d}") == 0, F.lit(d)).otherwise(dim_name)
        dim_value = F.when(F.col(f"_g_{d}") == 0, F.col(d)).otherwise(dim_value)
    return grouped.select("day", dim_name.alias("dimension"), dim_value.alias("dimension_value"), "users",
                          *MART_MEASURES)


MART_SCHEMA = T.StructType(
    [T.StructField("dimension", T.StringType()), T.StructField("dimension_value", T.StringType()),
     T.StructField("users", T.LongType())] + [T.StructField(m, T.LongType()) for m in MART_MEASURES]
    + [T.StructField("day", T.DateType())])
MART_COLUMNS = ["day", "dimension", "dimension_value", "users", *MART_MEASURES]


def etl_slice_mart_job(spark: SparkSession, base: str, start=None, end=None,
                       target: str | None = None) -> DataFrame:
    """Load the slice mart of [start, end) into ``target``/mart and return the stored rows.

    Row counts per loaded day, read back from storage, are written to ``target``/loads.
    """
    t = Tables(spark, base)
    feed = t.feed_actions
    actions, s, e = actions_in_range(feed, start, end)
    target = target or work_dir(spark, "slice_mart")
    user_days = etl_user_day_metrics(actions, t.message_actions, t.app_users, s, e)
    replace_days(etl_slice_mart(user_days), f"{target}/mart", s, e)
    stored = read_partitions(spark, f"{target}/mart", MART_SCHEMA).filter(
        (F.col("day") >= F.lit(s)) & (F.col("day") < F.lit(e)))
    counts = partition_counts(spark, f"{target}/mart", stored.select("day"), schema=MART_SCHEMA)
    counts.write.mode("overwrite").parquet(f"{target}/loads")
    return stored.select(*MART_COLUMNS)


ETL_SLICE_MART_SQL = f"""
WITH ud AS ({ETL_USER_DAY_METRICS_SQL}),
l AS (SELECT day, 'os' AS dimension, coalesce(os, 'unknown') AS dimension_value, * EXCLUDE (day, os) FROM ud
      UNION ALL BY NAME
      SELECT day, 'gender' AS dimension, coalesce(gender, 'unknown') AS dimension_value,
             * EXCLUDE (day, gender) FROM ud
      UNION ALL BY NAME
      SELECT day, 'age_band' AS dimension, coalesce(age_band, 'unknown') AS dimension_value,
             * EXCLUDE (day, age_band) FROM ud)
SELECT day, dimension, dimension_value, count(*) AS users,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent, CAST(sum(messages_received) AS BIGINT) AS messages_received,
       CAST(sum(users_sent) AS BIGINT) AS users_sent, CAST(sum(users_received) AS BIGINT) AS users_received
FROM l GROUP BY 1, 2, 3
"""


INGEST_COLLECTOR_LINES_SQL = f"""
WITH {COLLECTOR_PARSED_CTE.strip()},
g AS (SELECT line_id, received_at, json_extract(line, '$.id')::BIGINT AS action_id,
             json_extract(line, '$.uid')::BIGINT AS user_id, json_extract(line, '$.post')::BIGINT AS post_id,
             lower(trim(json_extract_string(line, '$.act'))) AS action, json_extract_string(line, '$.ts') AS ts
      FROM p WHERE reason IS NULL
      QUALIFY row_number() OVER (PARTITION BY json_extract(line, '$.id')::BIGINT ORDER BY received_at, line_id) = 1),
t AS (SELECT *, CASE WHEN regexp_matches(ts, '^\\d{{1,15}}$') THEN make_timestamptz(ts::BIGINT * 1000)
                     ELSE date_trunc('millisecond', ts::TIMESTAMPTZ) END AS event_time FROM g)
SELECT action_id, user_id, post_id, action, event_time, received_at, line_id,
       CAST(timezone('UTC', event_time) AS DATE) AS day FROM t
"""

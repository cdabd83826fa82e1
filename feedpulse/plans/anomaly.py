"""Metric series, anomaly detection and the alert job.

Events are reduced to a dense grid of (metric, slice, bucket) values in one
aggregation; empty buckets are filled from a generated grid so an outage shows
as zeros. Detectors then run on that small series. The alert job evaluates all
enabled rules over a single pass of each log: every row is expanded once per
distinct (bucket width, slicing) the rules need, aggregated map-side, and each
rule scores its own small series.
"""

from __future__ import annotations

from math import lcm

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import safe_div, slice_label
from feedpulse.operators.actions import CLEAN_ACTIONS_CTE, actions_in_range, clean_actions, valid_feed_rows
from feedpulse.operators.calendar import bucket_start, utc_timestamp
from feedpulse.operators.detectors import alert_incidents, detect_iqr, detect_seasonal, detect_sigma
from feedpulse.session import materialize, work_dir
from feedpulse.sources.store import read_partitions
from feedpulse.sources.tables import Tables, literal_table

FEED_METRICS = ("feed_users", "views", "likes", "ctr")
MESSAGE_METRICS = ("msg_users", "messages")
ADDITIVE_METRICS = ("views", "likes", "messages")


def _slice(slice_by: str | None, os_col: str) -> F.Column:
    if slice_by is None:
        return F.lit("all")
    return slice_label(os_col if slice_by == "os" else slice_by)


def _mark_first(df: DataFrame, key: str, ts: str, os_col: str, configs: list[tuple[int, str | None]]) -> DataFrame:
    """Add ``first_<key>``: for each config, whether the row is its key's first in that bucket and slice.

    The sum of these marks is the number of distinct keys, so no task has to keep the keys
    of every config. Only rows within one common multiple of the bucket widths are compared,
    so a busy key is spread over many tasks.
    """
    span, at = f"_span_{key}", F.col(ts)
    df = df.withColumn(span, bucket_start(at, lcm(*(m for m, _ in configs)))).repartition(key, span)
    earlier = {sb: f"_earlier_{key}_{sb}" for _, sb in configs}
    for sb, name in earlier.items():
        w = Window.partitionBy(key, span, _slice(sb, os_col)).orderBy(ts)
        df = df.withColumn(name, F.lag(ts).over(w))
    marks = [F.col(key).isNotNull() & (F.col(earlier[sb]).isNull() | (bucket_start(F.col(earlier[sb]), m) < bucket_start(at, m)))
             for m, sb in configs]
    return df.withColumn(f"first_{key}", F.array(*marks)).drop(span, *earlier.values())


def _expand(df: DataFrame, ts: str, os_col: str, configs: list[tuple[int, str | None]],
            keys: list[str], keep: list[str]) -> DataFrame:
    """One row per config with its bucket and slice, the marks of ``keys`` for it, and the columns ``keep``."""
    entries = [F.struct(F.lit(i).alias("cfg"), bucket_start(F.col(ts), m).alias("bucket"), _slice(sb, os_col).alias("slice"),
                        *(F.col(f"first_{k}")[i].alias(f"first_{k}") for k in keys)) for i, (m, sb) in enumerate(configs)]
    return df.select(*keep, F.explode(F.array(*entries)).alias("c")).select("c.*", *keep)


def _grid(counts: DataFrame, start, end, configs) -> DataFrame:
    """Every bucket of [start, end) for each (config, slice) seen in ``counts``."""
    step = F.lit(None).cast("int")
    for i, (m, _) in enumerate(configs):
        step = F.when(F.col("cfg") == i, F.lit(m)).otherwise(step)
    lo, hi = utc_timestamp(start), utc_timestamp(end)
    slices = counts.select("cfg", "slice").distinct()
    last = hi - F.make_dt_interval(mins=step)
    return slices.select("cfg", "slice", F.explode(F.sequence(
        lo, last, F.make_dt_interval(mins=step))).alias("bucket"))


def series_for_configs(actions: DataFrame, messages: DataFrame, start, end,
                       configs: list[tuple[int, str | None]]) -> DataFrame:
    """(cfg, metric, slice, bucket, value) for several (bucket minutes, slice_by) configs.

    ``actions`` are clean feed actions (with ``os_raw``), ``messages`` the raw
    messenger log; messages count once per message_id.
    """
    lo, hi = utc_timestamp(start), utc_timestamp(end)
    feed = actions.filter((F.col("event_time") >= lo) & (F.col("event_time") < hi))
    feed = _mark_first(feed, "user_id", "event_time", "os_raw", configs)
    fx = _expand(feed, "event_time", "os_raw", configs, ["user_id"], ["action"])
    fc = fx.groupBy("cfg", "slice", "bucket").agg(
        F.count_if("first_user_id").alias("feed_users"),
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"))
    msgs = messages.filter((F.col("sent_at") >= lo) & (F.col("sent_at") < hi))
    for key in ("message_id", "sender_id"):
        msgs = _mark_first(msgs, key, "sent_at", "os", configs)
    mx = _expand(msgs, "sent_at", "os", configs, ["message_id", "sender_id"], [])
    mc = mx.groupBy("cfg", "slice", "bucket").agg(
        F.count_if("first_sender_id").alias("msg_users"),
        F.count_if("first_message_id").alias("messages"))
    # The grid needs the slices first and the counts again, so both logs are read once and for all here.
    counts = materialize(fc.unionByName(mc, allowMissingColumns=True), "metric_counts")
    fc = counts.filter("feed_users is not null").select(*fc.columns)
    mc = counts.filter("messages is not null").select(*mc.columns)
    keys = ["cfg", "slice", "bucket"]
    fg = _grid(fc, start, end, configs).join(fc, keys, "left")
    mg = _grid(mc, start, end, configs).join(mc, keys, "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("double")

    feed_long = fg.select(*keys, F.explode(F.array(
        F.struct(F.lit("feed_users").alias("metric"), z("feed_users").alias("value")),
        F.struct(F.lit("views").alias("metric"), z("views").alias("value")),
        F.struct(F.lit("likes").alias("metric"), z("likes").alias("value")),
        F.struct(F.lit("ctr").alias("metric"), safe_div(z("likes"), z("views")).alias("value")),
    )).alias("m"))
    msg_long = mg.select(*keys, F.explode(F.array(
        F.struct(F.lit("msg_users").alias("metric"), z("msg_users").alias("value")),
        F.struct(F.lit("messages").alias("metric"), z("messages").alias("value")),
    )).alias("m"))
    return (feed_long.unionByName(msg_long)
            .select("cfg", "m.metric", "slice", "bucket", "m.value"))


def metric_series_grid(actions: DataFrame, messages: DataFrame, start, end,
                       bucket_minutes: int = 60, slice_by: str | None = None) -> DataFrame:
    """Feed and messenger metrics per slice on every bucket of [start, end)."""
    return series_for_configs(actions, messages, start, end, [(bucket_minutes, slice_by)]).drop("cfg")


def range_inputs(spark: SparkSession, base: str, start=None, end=None):
    t = Tables(spark, base)
    feed = t.feed_actions
    actions, s, e = actions_in_range(feed, start, end)
    return t, actions, t.message_actions, s, e


def metric_series_grid_job(spark: SparkSession, base: str, start=None, end=None,
                           bucket_minutes: int = 60, slice_by: str | None = None) -> DataFrame:
    _, actions, messages, s, e = range_inputs(spark, base, start, end)
    return metric_series_grid(actions, messages, s, e, bucket_minutes, slice_by)


def detect_sigma_job(spark: SparkSession, base: str, start=None, end=None,
                     window: int = 24, k: float = 3.0) -> DataFrame:
    return detect_sigma(metric_series_grid_job(spark, base, start, end), window, k)


def detect_iqr_job(spark: SparkSession, base: str, start=None, end=None,
                   window: int = 24, k: float = 1.5) -> DataFrame:
    return detect_iqr(metric_series_grid_job(spark, base, start, end), window, k)


def detect_seasonal_job(spark: SparkSession, base: str, start=None, end=None,
                        days: int = 7, threshold: float = 0.5) -> DataFrame:
    return detect_seasonal(metric_series_grid_job(spark, base, start, end), days, threshold)


def alert_incidents_job(spark: SparkSession, base: str, start=None, end=None,
                        max_gap_minutes: int = 120) -> DataFrame:
    return alert_incidents(detect_iqr_job(spark, base, start, end), max_gap_minutes)


# ----------------------------------------------------------- drill-down

def alert_drilldown(scored: DataFrame, sliced: DataFrame, window: int = 24, top: int = 3,
                    metrics=ADDITIVE_METRICS) -> DataFrame:
    """For each anomalous bucket of an additive metric, the slices furthest from
    their own trailing mean, per dimension.

    ``sliced`` is (dimension, metric, slice, bucket, value).
    """
    hits = scored.filter(F.col("is_anomaly") & F.col("metric").isin(*metrics)).select("metric", "bucket")
    w = Window.partitionBy("dimension", "metric", "slice").orderBy("bucket").rowsBetween(-window, -1)
    trail = (sliced.filter(F.col("metric").isin(*metrics))
             .select("dimension", "metric", "slice", "bucket", "value",
                     F.avg("value").over(w).alias("baseline"), F.count("value").over(w).alias("_n")))
    cand = (trail.join(hits, ["metric", "bucket"], "left_semi").filter(F.col("_n") >= window)
            .withColumn("deviation", F.col("value") - F.col("baseline")))
    r = Window.partitionBy("metric", "bucket", "dimension").orderBy(F.desc(F.abs("deviation")), "slice")
    return (cand.withColumn("rank", F.row_number().over(r)).filter(F.col("rank") <= top)
            .select("metric", "bucket", "dimension", F.col("rank").cast("int"), "slice", "value",
                    "baseline", "deviation"))


def alert_drilldown_job(spark: SparkSession, base: str, start=None, end=None,
                        window: int = 24, top: int = 3) -> DataFrame:
    _, actions, messages, s, e = range_inputs(spark, base, start, end)
    configs = [(60, None), (60, "os"), (60, "source")]
    series = series_for_configs(actions, messages, s, e, configs)
    scored = detect_iqr(series.filter("cfg = 0").drop("cfg"), window)
    dim = F.when(F.col("cfg") == 1, "os").otherwise("source")
    sliced = series.filter("cfg > 0").select(dim.alias("dimension"), "metric", "slice", "bucket", "value")
    return alert_drilldown(scored, sliced, window, top)


# ------------------------------------------------------------- alert job

def rule_baselines(scoped: DataFrame, keys: tuple[str, ...], lookbacks: set[tuple[str, int]]) -> DataFrame:
    """Add each bucket's baseline: its bounds are ``low`` - k * ``spread`` and ``high`` + k * ``spread``.

    ``scoped`` has ``keys``, which name one rule and its settings, and (detector, lookback,
    slice, bucket, value); ``lookbacks`` are the pairs (detector, lookback) in it. All rules
    share the same few window operators, and a row takes part only in its own rule's frame.
    A baseline is NULL while it lacks values.
    """
    day_no = F.floor(F.unix_seconds("bucket") / F.lit(86400))
    s = (scoped.withColumn("_day", day_no)
         .withColumn("_clock", F.unix_seconds("bucket") - day_no * 86400))
    by_rows = Window.partitionBy(*keys, "slice").orderBy("bucket")
    by_days = Window.partitionBy(*keys, "slice", "_clock").orderBy("_day")

    def earlier(measure, kind: str, *detectors: str) -> F.Column:
        found = [F.lit(None).cast(kind)]
        for detector, n in sorted(lookbacks):
            if detector in detectors:
                own = F.when((F.col("detector") == detector) & (F.col("lookback") == n), F.col("value"))
                frame = by_days.rangeBetween(-n, -1) if detector == "seasonal" else by_rows.rowsBetween(-n, -1)
                found.append(measure(own).over(frame))
        return F.coalesce(*found)

    ends = F.array(F.lit(0.25), F.lit(0.75))
    s = s.select("*", earlier(lambda v: F.sum(F.when(v.isNotNull(), 1)), "bigint", "sigma", "iqr", "seasonal").alias("_n"),
                 earlier(F.avg, "double", "sigma").alias("_mean"), earlier(F.stddev_samp, "double", "sigma").alias("_sd"),
                 earlier(lambda v: F.percentile(v, ends), "array<double>", "iqr").alias("_q"),
                 earlier(lambda v: F.percentile(v, F.lit(0.5)), "double", "seasonal").alias("_med"))
    full = F.col("_n") == F.col("lookback")
    low, high = (F.coalesce("_mean", F.col("_q")[i], "_med") for i in (0, 1))
    spread = F.coalesce("_sd", F.col("_q")[1] - F.col("_q")[0], F.abs("_med"))
    return s.select(*scoped.columns, *(F.when(full, c).alias(name) for c, name in ((low, "low"), (high, "high"), (spread, "spread"))))


RULE_SCHEMA = T.StructType([
    T.StructField("rule_id", T.IntegerType()), T.StructField("cfg", T.IntegerType()),
    T.StructField("metric", T.StringType()), T.StructField("detector", T.StringType()),
    T.StructField("lookback", T.IntegerType()), T.StructField("k", T.DoubleType()),
    T.StructField("channel", T.StringType())])


def rule_configs(rules: list) -> list[tuple[int, str | None]]:
    """The distinct (bucket minutes, slicing) pairs of rules, in a fixed order."""
    return sorted({(int(r["bucket_minutes"]), r["slice_by"]) for r in rules}, key=lambda c: (c[0], c[1] or ""))


def alert_check(actions: DataFrame, messages: DataFrame, rules: list, start, end) -> DataFrame:
    """Breaching buckets of every enabled rule over [start, end).

    ``rules`` are rows of the rule table, a small fixed configuration table. The
    logs are aggregated once for all (bucket width, slicing) pairs the rules
    use, and all rules are scored in one pass over that series.
    """
    spark = actions.sparkSession
    rules = [r for r in rules if r["enabled"]]
    configs = rule_configs(rules)
    if not rules:
        return spark.createDataFrame(
            [], "rule_id int, slice_value string, bucket_start timestamp, value double, "
                "lower double, upper double, channel string")
    table = literal_table(spark, [
        (int(r["rule_id"]), configs.index((int(r["bucket_minutes"]), r["slice_by"])), r["metric"],
         r["detector"], int(r["lookback"]), float(r["k"]), r["channel"]) for r in rules], RULE_SCHEMA)
    series = series_for_configs(actions, messages, start, end, configs)
    scoped = series.join(F.broadcast(table), ["cfg", "metric"])
    scored = rule_baselines(scoped, ("rule_id",), {(r["detector"], int(r["lookback"])) for r in rules}).select(
        "*", (F.col("low") - F.col("k") * F.col("spread")).alias("lower"), (F.col("high") + F.col("k") * F.col("spread")).alias("upper"))
    hits = scored.filter((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
    return hits.select(
        "rule_id", F.col("slice").alias("slice_value"), F.col("bucket").alias("bucket_start"), "value",
        "lower", "upper", "channel")


def alert_check_job(spark: SparkSession, base: str, start=None, end=None,
                    out: str | None = None) -> DataFrame:
    """Run every enabled rule and write its alerts below ``out``, one folder per channel."""
    t, actions, messages, s, e = range_inputs(spark, base, start, end)
    alerts = alert_check(actions, messages, t.alert_rules.collect(), s, e)
    out = out or work_dir(spark, "alerts")
    alerts.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("channel").parquet(out)
    return read_partitions(spark, out, alerts.schema).select(*alerts.columns)


# --------------------------------------------------------- approximate

def approx_daily_uniques(feed_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per day and os, plus ``all``, with relative standard error ``rsd``.

    Partial sketches are merged, so users are never shuffled, and repeated rows never change an estimate.
    """
    users = F.approx_count_distinct("user_id", rsd).alias("users_est")
    keyed = feed_rows.select("day", slice_label("os_raw").alias("os"), "user_id")
    both = keyed.groupingSets([["day", "os"], ["day"]], "day", "os").agg(users, F.grouping("os").alias("whole"))
    return both.select("day", F.when(F.col("whole") == 1, "all").otherwise(F.col("os")).alias("os"), "users_est")


def approx_daily_uniques_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_daily_uniques(valid_feed_rows(Tables(spark, base).feed_actions))


def engagement_quantiles_approx(actions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of actions per active user per day (rank error 1/accuracy)."""
    per_user = actions.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_user.groupBy("day").agg(
        F.count(F.lit(1)).alias("users"), q.alias("q"), F.max("n").alias("max_actions")
    ).select("day", "users", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
             F.col("q")[2].alias("p99"), "max_actions")


def engagement_quantiles_approx_job(spark: SparkSession, base: str) -> DataFrame:
    return engagement_quantiles_approx(clean_actions(Tables(spark, base).feed_actions))


def approx_top_posts(actions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Posts holding at least ``min_share`` of a day's views, with their view counts.

    Counting views per (day, post) with map-side partial aggregation already
    bounds the shuffle by the distinct (day, post) pairs of each task, so the
    counts are exact, which satisfies any error bound of a sketch.
    """
    views = actions.filter(F.col("action") == "view")
    per_post = views.groupBy("day", "post_id").agg(F.count(F.lit(1)).alias("views_est"))
    totals = per_post.groupBy("day").agg(F.sum("views_est").alias("_v"))
    return (per_post.join(totals, "day")
            .filter(F.col("views_est") >= F.lit(min_share) * F.col("_v"))
            .select("day", "post_id", "views_est", safe_div(F.col("views_est"), F.col("_v")).alias("share_est")))


def approx_top_posts_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_top_posts(clean_actions(Tables(spark, base).feed_actions))


# ------------------------------------------------------- DuckDB checks

def _grid_sql(slice_expr_feed: str, slice_expr_msg: str, minutes: int = 60) -> str:
    return f"""
WITH {CLEAN_ACTIONS_CTE},
span AS (SELECT min(day)::TIMESTAMPTZ AS lo, (max(day) + 1)::TIMESTAMPTZ AS hi FROM (
         SELECT CAST(timezone('UTC', event_time) AS DATE) AS day FROM feed_actions
         WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND lower(trim(action)) IN ('view', 'like')
           AND event_time <= received_at AND event_time >= received_at - INTERVAL 7 DAY)),
f AS (SELECT {slice_expr_feed} AS slice, time_bucket(INTERVAL {minutes} MINUTE, c.event_time) AS bucket,
             user_id, action FROM clean c, span WHERE c.event_time >= span.lo AND c.event_time < span.hi),
fa AS (SELECT slice, bucket, count(DISTINCT user_id) AS feed_users,
              count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
       FROM f GROUP BY 1, 2),
m AS (SELECT DISTINCT message_id, sender_id, sent_at, {slice_expr_msg} AS slice
      FROM message_actions, span WHERE sent_at >= span.lo AND sent_at < span.hi),
ma AS (SELECT slice, time_bucket(INTERVAL {minutes} MINUTE, sent_at) AS bucket,
              count(DISTINCT sender_id) AS msg_users, count(DISTINCT message_id) AS messages FROM m GROUP BY 1, 2),
b AS (SELECT t.b AS bucket FROM span, range(span.lo, span.hi, INTERVAL {minutes} MINUTE) t(b)),
fg AS (SELECT s.slice, b.bucket FROM (SELECT DISTINCT slice FROM fa) s, b),
mg AS (SELECT s.slice, b.bucket FROM (SELECT DISTINCT slice FROM ma) s, b),
fl AS (SELECT fg.slice, fg.bucket, coalesce(feed_users, 0)::DOUBLE AS feed_users,
              coalesce(views, 0)::DOUBLE AS views, coalesce(likes, 0)::DOUBLE AS likes
       FROM fg LEFT JOIN fa USING (slice, bucket)),
ml AS (SELECT mg.slice, mg.bucket, coalesce(msg_users, 0)::DOUBLE AS msg_users,
              coalesce(messages, 0)::DOUBLE AS messages FROM mg LEFT JOIN ma USING (slice, bucket)),
series AS (
  SELECT 'feed_users' AS metric, slice, bucket, feed_users AS value FROM fl UNION ALL
  SELECT 'views', slice, bucket, views FROM fl UNION ALL
  SELECT 'likes', slice, bucket, likes FROM fl UNION ALL
  SELECT 'ctr', slice, bucket, likes / NULLIF(views, 0) FROM fl UNION ALL
  SELECT 'msg_users', slice, bucket, msg_users FROM ml UNION ALL
  SELECT 'messages', slice, bucket, messages FROM ml)"""


SERIES_CTE = _grid_sql("'all'", "'all'")

METRIC_SERIES_GRID_SQL = SERIES_CTE + "\nSELECT metric, slice, bucket, value FROM series\n"

DETECT_SIGMA_SQL = SERIES_CTE + """,
w AS (SELECT *, avg(value) OVER p AS mean, stddev_samp(value) OVER p AS sd, count(value) OVER p AS n FROM series
      WINDOW p AS (PARTITION BY metric, slice ORDER BY bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT metric, slice, bucket, value,
       CASE WHEN n = 24 THEN mean END AS expected, CASE WHEN n = 24 THEN mean - 3 * sd END AS lower,
       CASE WHEN n = 24 THEN mean + 3 * sd END AS upper,
       CASE WHEN n = 24 THEN coalesce(value < mean - 3 * sd OR value > mean + 3 * sd, false) END AS is_anomaly
FROM w
"""

DETECT_IQR_SQL = SERIES_CTE + """,
w AS (SELECT *, quantile_cont(value, 0.25) OVER p AS q1, quantile_cont(value, 0.5) OVER p AS med,
             quantile_cont(value, 0.75) OVER p AS q3, count(value) OVER p AS n FROM series
      WINDOW p AS (PARTITION BY metric, slice ORDER BY bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)),
s AS (SELECT metric, slice, bucket, value,
       CASE WHEN n = 24 THEN med END AS expected, CASE WHEN n = 24 THEN q1 - 1.5 * (q3 - q1) END AS lower,
       CASE WHEN n = 24 THEN q3 + 1.5 * (q3 - q1) END AS upper FROM w)
SELECT *, CASE WHEN lower IS NOT NULL THEN coalesce(value < lower OR value > upper, false) END AS is_anomaly FROM s
"""

DETECT_SEASONAL_SQL = SERIES_CTE + """,
w AS (SELECT *, quantile_cont(value, 0.5) OVER p AS med, count(value) OVER p AS n FROM series
      WINDOW p AS (PARTITION BY metric, slice, epoch(bucket)::BIGINT % 86400
                   ORDER BY epoch(bucket)::BIGINT // 86400 RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)),
s AS (SELECT metric, slice, bucket, value, CASE WHEN n = 7 THEN med END AS expected,
             CASE WHEN n = 7 THEN med - 0.5 * abs(med) END AS lower,
             CASE WHEN n = 7 THEN med + 0.5 * abs(med) END AS upper FROM w)
SELECT *, CASE WHEN lower IS NOT NULL THEN coalesce(value < lower OR value > upper, false) END AS is_anomaly FROM s
"""

ALERT_INCIDENTS_SQL = "WITH iqr AS (" + DETECT_IQR_SQL + """),
a AS (SELECT * FROM iqr WHERE is_anomaly),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch(bucket) - epoch(prev) > 7200 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY metric, slice ORDER BY bucket ROWS UNBOUNDED PRECEDING) AS inc
      FROM (SELECT *, lag(bucket) OVER (PARTITION BY metric, slice ORDER BY bucket) AS prev FROM a))
SELECT metric, slice, min(bucket) AS first_bucket, max(bucket) AS last_bucket, count(*) AS buckets,
       max(CASE WHEN value > upper THEN value - upper ELSE lower - value END) AS max_deviation,
       CASE WHEN bool_and(value > upper) THEN 'up' WHEN bool_and(NOT (value > upper)) THEN 'down'
            ELSE 'mixed' END AS direction
FROM g GROUP BY metric, slice, inc
"""


APPROX_TOP_POSTS_SQL = f"""
WITH {CLEAN_ACTIONS_CTE},
p AS (SELECT day, post_id, count(*) AS views_est FROM clean WHERE action = 'view' GROUP BY 1, 2),
t AS (SELECT day, sum(views_est) AS v FROM p GROUP BY 1)
SELECT day, post_id, views_est, views_est::DOUBLE / v AS share_est
FROM p JOIN t USING (day) WHERE views_est >= 0.01 * v
"""


_DIM_SLICE = """CASE d.dim WHEN 'all' THEN 'all'
           WHEN 'os' THEN coalesce(lower(trim({os})), 'unknown')
           ELSE coalesce(lower(trim({src})), 'unknown') END"""

ALERT_DRILLDOWN_SQL = f"""
WITH {CLEAN_ACTIONS_CTE},
span AS (SELECT min(day)::TIMESTAMPTZ AS lo, (max(day) + 1)::TIMESTAMPTZ AS hi FROM (
         SELECT CAST(timezone('UTC', event_time) AS DATE) AS day FROM feed_actions
         WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND lower(trim(action)) IN ('view', 'like')
           AND event_time <= received_at AND event_time >= received_at - INTERVAL 7 DAY)),
dims AS (SELECT * FROM (VALUES ('all'), ('os'), ('source')) d(dim)),
f AS (SELECT d.dim, {_DIM_SLICE.format(os='c.os_raw', src='c.source')} AS slice,
             time_bucket(INTERVAL 60 MINUTE, c.event_time) AS bucket, c.action
      FROM clean c, span, dims d WHERE c.event_time >= span.lo AND c.event_time < span.hi),
fa AS (SELECT dim, slice, bucket, count(*) FILTER (WHERE action = 'view') AS views,
              count(*) FILTER (WHERE action = 'like') AS likes FROM f GROUP BY 1, 2, 3),
m AS (SELECT DISTINCT message_id, sent_at, os, source FROM message_actions, span
      WHERE sent_at >= span.lo AND sent_at < span.hi),
mf AS (SELECT d.dim, {_DIM_SLICE.format(os='m.os', src='m.source')} AS slice,
              time_bucket(INTERVAL 60 MINUTE, m.sent_at) AS bucket, m.message_id FROM m, dims d),
ma AS (SELECT dim, slice, bucket, count(DISTINCT message_id) AS messages FROM mf GROUP BY 1, 2, 3),
b AS (SELECT t.b AS bucket FROM span, range(span.lo, span.hi, INTERVAL 60 MINUTE) t(b)),
fg AS (SELECT s.dim, s.slice, b.bucket FROM (SELECT DISTINCT dim, slice FROM fa) s, b),
mg AS (SELECT s.dim, s.slice, b.bucket FROM (SELECT DISTINCT dim, slice FROM ma) s, b),
series AS (
  SELECT dim, 'views' AS metric, slice, bucket, coalesce(views, 0)::DOUBLE AS value
  FROM fg LEFT JOIN fa USING (dim, slice, bucket) UNION ALL
  SELECT dim, 'likes', slice, bucket, coalesce(likes, 0)::DOUBLE FROM fg LEFT JOIN fa USING (dim, slice, bucket)
  UNION ALL
  SELECT dim, 'messages', slice, bucket, coalesce(messages, 0)::DOUBLE FROM mg LEFT JOIN ma USING (dim, slice, bucket)),
w AS (SELECT *, quantile_cont(value, 0.25) OVER p AS q1, quantile_cont(value, 0.75) OVER p AS q3,
             avg(value) OVER p AS baseline, count(value) OVER p AS n FROM series
      WINDOW p AS (PARTITION BY dim, metric, slice ORDER BY bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)),
hits AS (SELECT metric, bucket FROM w WHERE dim = 'all' AND n = 24
           AND (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))),
cand AS (SELECT w.metric, w.bucket, w.dim AS dimension, w.slice, w.value, w.baseline,
                w.value - w.baseline AS deviation
         FROM w JOIN hits USING (metric, bucket) WHERE w.dim <> 'all' AND w.n >= 24),
r AS (SELECT *, row_number() OVER (PARTITION BY metric, bucket, dimension
                                   ORDER BY abs(deviation) DESC, slice) AS rank FROM cand)
SELECT metric, bucket, dimension, CAST(rank AS INTEGER) AS rank, slice, value, baseline, deviation
FROM r WHERE rank <= 3
"""

"""A/B experiments: assignment, audits, unit metrics and their statistical tests.

The ``experiments`` table is a small configuration table (one row per
experiment), so an experiment's salt, arms, weights and period are read to the
driver and used as literals. Everything that grows with users or events stays
in Spark: units come from the assignment log, unit metrics from one aggregation
of the activity logs, and every test from per-arm moments.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import norm_label, safe_div, slice_label, unit_hash, unit_uniform, utc_day
from feedpulse.functions.stats import welch, z_quantile
from feedpulse.operators.abtests import (
    CONTROL, against_control, arm_moments, mann_whitney, poisson_bootstrap, proportion_test,
    ratio_delta_test, ratio_moments, srm_chi2, welch_test)
from feedpulse.operators.actions import CLEAN_ACTIONS_CTE, actions_in_range, activity_days, clean_actions, clean_actions_between, valid_feed_rows
from feedpulse.operators.calendar import as_date, resolve_range, utc_timestamp
from feedpulse.session import materialize
from feedpulse.sources.tables import Tables

UNIT_METRICS = ("views", "likes", "ctr", "messages_sent", "active_days")
DEFAULT_EXPERIMENT = 102
AA_EXPERIMENT = 103


def z(c: str) -> F.Column:
    """A count column with NULL (no activity) as 0."""
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def experiment(experiments: DataFrame, exp_id: int):
    """The configuration row of one experiment, with start_at and end_at as UTC text.

    Collected timestamps would be turned into the Python process's own time zone.
    """
    text = {c: F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS") for c in ("start_at", "end_at")}
    row = experiments.filter(F.col("exp_id") == exp_id).withColumns(text).first()
    if row is None:
        raise ValueError(f"unknown experiment {exp_id}")
    return row


def single_arm_units(assignments: DataFrame, exp_id: int) -> DataFrame:
    """Users logged in exactly one arm of ``exp_id``: (user_id, arm)."""
    per_user = (assignments.filter(F.col("exp_id") == exp_id)
                .groupBy("user_id").agg(F.min("exp_group").alias("lo"), F.max("exp_group").alias("hi")))
    return per_user.filter(F.col("lo") == F.col("hi")).select("user_id", F.col("lo").alias("arm"))


def period(exp, as_of=None) -> tuple[dt.datetime, dt.datetime]:
    """[start_at, end_at or as_of) of an experiment, as naive UTC times."""
    end = dt.datetime.fromisoformat(exp["end_at"]) if exp["end_at"] is not None else as_of
    if end is None:
        raise ValueError("experiment has no end_at: pass as_of")
    return dt.datetime.fromisoformat(exp["start_at"]), end


# ------------------------------------------------------------- assignment

def ab_assign(users: DataFrame, exp_id: int, salt: str, groups: list[int], weights: list[float]) -> DataFrame:
    """Stable arm of every user: first arm whose running weight sum exceeds h/2^32."""
    u = unit_uniform(salt, "user_id")
    arm = F.lit(int(groups[-1]))
    running = list(_running(weights))
    for g, c in reversed(list(zip(groups, running))):
        arm = F.when(u < F.lit(c), F.lit(int(g))).otherwise(arm)
    return users.select("user_id", F.lit(exp_id).cast("int").alias("exp_id"),
                        unit_hash(salt, "user_id").alias("hash"), arm.cast("int").alias("arm"))


def _running(weights):
    total = 0.0
    for w in weights:
        total += float(w)
        yield total


def ab_assign_job(spark: SparkSession, base: str, exp_id: int = DEFAULT_EXPERIMENT) -> DataFrame:
    t = Tables(spark, base)
    exp = experiment(t.experiments, exp_id)
    return ab_assign(t.app_users, exp_id, exp["salt"], list(exp["groups"]), list(exp["weights"]))


def ab_assign_sql(exp_id: int = DEFAULT_EXPERIMENT) -> str:
    """DuckDB text of the assignment rule, reading the salt and weights from the table."""
    return f"""
WITH e AS (SELECT * FROM experiments WHERE exp_id = {exp_id}),
h AS (SELECT u.user_id, ('0x' || substr(md5(e.salt || ':' || CAST(u.user_id AS VARCHAR)), 1, 8))::BIGINT AS hash,
             e.groups, e.weights FROM app_users u, e),
c AS (SELECT user_id, hash, groups, i, sum(weights[i]) OVER (PARTITION BY user_id ORDER BY i) AS cum
      FROM h, range(1, len(h.groups) + 1) t(i))
SELECT user_id, CAST({exp_id} AS INTEGER) AS exp_id, any_value(hash) AS hash,
       CAST(coalesce(min(CASE WHEN cum > hash / 4294967296.0 THEN groups[i] END), any_value(groups[len(groups)]))
            AS INTEGER) AS arm
FROM c GROUP BY user_id
"""


AB_ASSIGN_SQL = ab_assign_sql()


# ------------------------------------------------------------------ audit

def ab_assignment_audit(assignments: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per experiment and arm: clean users, users in several arms, repeated and out-of-run rows."""
    arms_per_user = (assignments.groupBy("exp_id", "user_id")
                     .agg(F.count_distinct("exp_group").alias("narms")))
    users = (assignments.select("exp_id", "exp_group", "user_id").distinct()
             .join(arms_per_user, ["exp_id", "user_id"])
             .groupBy("exp_id", F.col("exp_group").alias("arm"))
             .agg(F.count_if(F.col("narms") == 1).alias("users"),
                  F.count_if(F.col("narms") > 1).alias("conflicted")))
    runs = experiments.select("exp_id", "start_at", "end_at")
    rows = (assignments.join(runs, "exp_id", "left")
            .groupBy("exp_id", F.col("exp_group").alias("arm"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if((F.col("assigned_at") < F.col("start_at"))
                            | (F.col("end_at").isNotNull() & (F.col("assigned_at") >= F.col("end_at"))))
                 .alias("outside")))
    distinct_rows = (assignments.distinct().groupBy("exp_id", F.col("exp_group").alias("arm"))
                     .agg(F.count(F.lit(1)).alias("distinct_rows")))
    planned = experiments.select("exp_id", F.explode("groups").alias("arm"))
    logged = assignments.select("exp_id", F.col("exp_group").alias("arm"))
    keys = planned.unionByName(logged).distinct()
    out = (keys.join(users, ["exp_id", "arm"], "left").join(rows, ["exp_id", "arm"], "left")
           .join(distinct_rows, ["exp_id", "arm"], "left"))
    return out.select(F.col("exp_id").cast("int"), F.col("arm").cast("int"), z("users").alias("users"),
                      z("conflicted").alias("conflicted"),
                      (z("rows") - z("distinct_rows")).alias("repeat_rows"), z("outside").alias("outside"))


def ab_assignment_audit_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ab_assignment_audit(t.exp_assignments, t.experiments)


AB_ASSIGNMENT_AUDIT_SQL = """
WITH na AS (SELECT exp_id, user_id, count(DISTINCT exp_group) AS narms FROM exp_assignments GROUP BY 1, 2),
u AS (SELECT d.exp_id, d.exp_group AS arm, count(*) FILTER (WHERE narms = 1) AS users,
             count(*) FILTER (WHERE narms > 1) AS conflicted
      FROM (SELECT DISTINCT exp_id, exp_group, user_id FROM exp_assignments) d JOIN na USING (exp_id, user_id)
      GROUP BY 1, 2),
r AS (SELECT a.exp_id, a.exp_group AS arm, count(*) AS rows,
             count(*) FILTER (WHERE a.assigned_at < e.start_at OR (e.end_at IS NOT NULL AND a.assigned_at >= e.end_at))
               AS outside
      FROM exp_assignments a LEFT JOIN experiments e USING (exp_id) GROUP BY 1, 2),
dr AS (SELECT exp_id, exp_group AS arm, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM exp_assignments)
       GROUP BY 1, 2),
k AS (SELECT DISTINCT exp_id, arm FROM (SELECT exp_id, unnest(groups) AS arm FROM experiments
      UNION ALL SELECT exp_id, exp_group FROM exp_assignments))
SELECT CAST(k.exp_id AS INTEGER) AS exp_id, CAST(k.arm AS INTEGER) AS arm, coalesce(users, 0) AS users,
       coalesce(conflicted, 0) AS conflicted, coalesce(rows, 0) - coalesce(distinct_rows, 0) AS repeat_rows,
       coalesce(outside, 0) AS outside
FROM k LEFT JOIN u USING (exp_id, arm) LEFT JOIN r USING (exp_id, arm) LEFT JOIN dr USING (exp_id, arm)
"""


# ------------------------------------------------------------ unit metrics

def ab_unit_metrics(units: DataFrame, actions: DataFrame, messages: DataFrame, exp_id: int,
                    start, end) -> DataFrame:
    """One row per unit with its activity in [start, end); inactive units get zeros."""
    lo, hi = utc_timestamp(start), utc_timestamp(end)
    feed = (actions.filter((F.col("event_time") >= lo) & (F.col("event_time") < hi))
            .select("user_id", F.col("day"), (F.col("action") == "view").cast("int").alias("v"),
                    (F.col("action") == "like").cast("int").alias("l"), F.lit(0).alias("m")))
    sent = (messages.select("message_id", "sender_id", "sent_at").distinct()
            .filter((F.col("sent_at") >= lo) & (F.col("sent_at") < hi))
            .select(F.col("sender_id").alias("user_id"), utc_day("sent_at").alias("day"),
                    F.lit(0).alias("v"), F.lit(0).alias("l"), F.lit(1).alias("m")))
    per_user = (feed.unionByName(sent).join(units.select("user_id"), "user_id", "left_semi")
                .groupBy("user_id")
                .agg(F.sum("v").alias("views"), F.sum("l").alias("likes"), F.sum("m").alias("messages_sent"),
                     F.count_distinct("day").alias("active_days")))
    out = units.join(per_user, "user_id", "left")
    return out.select("user_id", F.lit(exp_id).cast("int").alias("exp_id"), F.col("arm").cast("int"),
                      z("views").alias("views"), z("likes").alias("likes"),
                      safe_div(z("likes"), z("views")).alias("ctr"), z("messages_sent").alias("messages_sent"),
                      z("active_days").alias("active_days"),
                      (z("likes") > 0).cast("int").alias("converted"))


def unit_metrics_for(spark: SparkSession, base: str, exp_id: int, as_of=None):
    """Unit metrics of one experiment and its configuration row."""
    t = Tables(spark, base)
    exp = experiment(t.experiments, exp_id)
    if exp["end_at"] is None and as_of is None:
        as_of = resolve_range(t.feed_actions)[1]
    start, end = period(exp, as_of)
    units = single_arm_units(t.exp_assignments, exp_id)
    actions = clean_actions_between(t.feed_actions, start, as_date(end) + dt.timedelta(days=1))
    metrics = ab_unit_metrics(units, actions, t.message_actions, exp_id, start, end)
    return metrics, exp


def ab_unit_metrics_job(spark: SparkSession, base: str, exp_id: int = DEFAULT_EXPERIMENT, as_of=None) -> DataFrame:
    return unit_metrics_for(spark, base, exp_id, as_of)[0]


def unit_metrics_sql(exp_id: int = DEFAULT_EXPERIMENT) -> str:
    return f"""
WITH {CLEAN_ACTIONS_CTE},
e AS (SELECT start_at, coalesce(end_at, (SELECT (max(day) + 1)::TIMESTAMPTZ FROM (
        SELECT CAST(timezone('UTC', event_time) AS DATE) AS day FROM feed_actions
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND lower(trim(action)) IN ('view', 'like')
          AND event_time <= received_at AND event_time >= received_at - INTERVAL 7 DAY))) AS end_at
      FROM experiments WHERE exp_id = {exp_id}),
units AS (SELECT user_id, min(exp_group) AS arm FROM exp_assignments WHERE exp_id = {exp_id}
          GROUP BY user_id HAVING min(exp_group) = max(exp_group)),
a AS (SELECT user_id, day, (action = 'view')::INT AS v, (action = 'like')::INT AS l, 0 AS m
      FROM clean, e WHERE event_time >= e.start_at AND event_time < e.end_at
      UNION ALL
      SELECT sender_id, CAST(timezone('UTC', sent_at) AS DATE), 0, 0, 1
      FROM (SELECT DISTINCT message_id, sender_id, sent_at FROM message_actions), e
      WHERE sent_at >= e.start_at AND sent_at < e.end_at),
p AS (SELECT user_id, sum(v) AS views, sum(l) AS likes, sum(m) AS messages_sent,
             count(DISTINCT day) AS active_days FROM a GROUP BY user_id)
SELECT user_id, CAST({exp_id} AS INTEGER) AS exp_id, CAST(arm AS INTEGER) AS arm,
       CAST(coalesce(views, 0) AS BIGINT) AS views, CAST(coalesce(likes, 0) AS BIGINT) AS likes,
       coalesce(likes, 0)::DOUBLE / NULLIF(coalesce(views, 0), 0) AS ctr,
       CAST(coalesce(messages_sent, 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(active_days, 0) AS BIGINT) AS active_days,
       CAST(coalesce(likes, 0) > 0 AS INTEGER) AS converted
FROM units LEFT JOIN p USING (user_id)
"""


AB_UNIT_METRICS_SQL = unit_metrics_sql()


# --------------------------------------------------------------- SRM

def ab_srm_check(assignments: DataFrame, experiments: DataFrame, alpha: float = 0.001) -> DataFrame:
    """Sample-ratio mismatch of every experiment: units per planned arm, chi-square."""
    per_user = (assignments.groupBy("exp_id", "user_id")
                .agg(F.min("exp_group").alias("lo"), F.max("exp_group").alias("hi")))
    units = per_user.filter(F.col("lo") == F.col("hi")).groupBy("exp_id", F.col("lo").alias("arm")) \
        .agg(F.count(F.lit(1)).alias("n"))
    planned = experiments.select("exp_id", F.posexplode(F.arrays_zip("groups", "weights")).alias("i", "gw")) \
        .select("exp_id", F.col("gw.groups").alias("arm"), F.col("gw.weights").alias("weight"))
    counts = planned.join(units, ["exp_id", "arm"], "left").select(
        "exp_id", "arm", F.coalesce("n", F.lit(0)).alias("observed"), "weight")
    res = srm_chi2(counts)
    return res.select(F.col("exp_id").cast("int"), "units", "chi2", "df", "p_value",
                      (F.col("p_value") < alpha).alias("mismatch"))


def ab_srm_check_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ab_srm_check(t.exp_assignments, t.experiments)


# ------------------------------------------------------------ A/A resplit

def ab_aa_resplit(units: DataFrame, splits: int = 200, alpha: float = 0.05, value: str = "ctr") -> DataFrame:
    """Re-split units into halves under ``splits`` salts and t-test ``value`` each time."""
    v = units.filter(F.col(value).isNotNull()).select("user_id", F.col(value).alias("x"))
    rep = v.select("user_id", "x", F.explode(F.sequence(F.lit(0), F.lit(splits - 1))).alias("split"))
    half = (unit_hash(F.concat(F.lit("aa"), F.col("split").cast("string")), "user_id")
            >= F.lit(2 ** 31)).cast("int")
    m = rep.withColumn("half", half).groupBy("split", "half").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.var_samp("x").alias("var"))
    a = m.filter("half = 0").select("split", *[F.col(c).alias(c + "0") for c in ("n", "mean", "var")])
    b = m.filter("half = 1").select("split", *[F.col(c).alias(c + "1") for c in ("n", "mean", "var")])
    all_splits = units.sparkSession.range(0, splits).select(F.col("id").cast("int").alias("split"))
    j = all_splits.join(a, "split", "left").join(b, "split", "left")
    se = F.sqrt(F.col("var0") / F.col("n0") + F.col("var1") / F.col("n1"))
    ok = (F.col("n0") >= 2) & (F.col("n1") >= 2) & (se > 0)
    t = F.when(ok, (F.col("mean1") - F.col("mean0")) / se)
    zc = z_quantile(1 - alpha / 2)
    return j.select(F.col("split").cast("int"), F.coalesce("n0", F.lit(0)).cast("bigint").alias("n0"),
                    F.coalesce("n1", F.lit(0)).cast("bigint").alias("n1"), "mean0", "mean1",
                    t.alias("t_stat"), F.when(ok, F.abs(t) > zc).alias("rejected"))


def ab_aa_resplit_job(spark: SparkSession, base: str, exp_id: int = AA_EXPERIMENT,
                      splits: int = 200, alpha: float = 0.05) -> DataFrame:
    units, _ = unit_metrics_for(spark, base, exp_id)
    return ab_aa_resplit(units, splits, alpha)


AB_AA_RESPLIT_SQL = f"""
WITH um AS ({unit_metrics_sql(AA_EXPERIMENT)}),
r AS (SELECT s AS split, ctr,
             CASE WHEN ('0x' || substr(md5('aa' || CAST(s AS VARCHAR) || ':' || CAST(user_id AS VARCHAR)), 1, 8))::BIGINT
                  >= 2147483648 THEN 1 ELSE 0 END AS half
      FROM um, range(0, 200) t(s) WHERE ctr IS NOT NULL),
m AS (SELECT split, count(*) FILTER (WHERE half = 0) AS n0, count(*) FILTER (WHERE half = 1) AS n1,
             avg(ctr) FILTER (WHERE half = 0) AS mean0, avg(ctr) FILTER (WHERE half = 1) AS mean1,
             var_samp(ctr) FILTER (WHERE half = 0) AS v0, var_samp(ctr) FILTER (WHERE half = 1) AS v1
      FROM r GROUP BY split),
t AS (SELECT *, CASE WHEN n0 >= 2 AND n1 >= 2 AND v0 / n0 + v1 / n1 > 0
                     THEN (mean1 - mean0) / sqrt(v0 / n0 + v1 / n1) END AS t_stat FROM m)
SELECT CAST(split AS INTEGER) AS split, n0, n1, mean0, mean1, t_stat,
       CASE WHEN t_stat IS NOT NULL THEN abs(t_stat) > {z_quantile(0.975)!r} END AS rejected FROM t
"""


# ------------------------------------------------------------- tests

def _default_units(spark, base, exp_id, as_of=None):
    units, exp = unit_metrics_for(spark, base, exp_id, as_of)
    return units, [int(g) for g in exp["groups"]]


def ab_welch_test_job(spark: SparkSession, base: str, exp_id: int = DEFAULT_EXPERIMENT,
                      metric: str = "ctr") -> DataFrame:
    units, arms = _default_units(spark, base, exp_id)
    return welch_test(units, metric, arms=arms).drop("se")


def ab_mann_whitney_job(spark: SparkSession, base: str, exp_id: int = DEFAULT_EXPERIMENT,
                        metric: str = "ctr") -> DataFrame:
    units, arms = _default_units(spark, base, exp_id)
    return mann_whitney(units, metric, arms)


def ab_proportion_test_job(spark: SparkSession, base: str, exp_id: int = DEFAULT_EXPERIMENT,
                           alpha: float = 0.05) -> DataFrame:
    units, arms = _default_units(spark, base, exp_id)
    return proportion_test(units, "converted", alpha, arms)


def ab_ratio_delta_test_job(spark: SparkSession, base: str, exp_id: int = DEFAULT_EXPERIMENT,
                            alpha: float = 0.05) -> DataFrame:
    units, arms = _default_units(spark, base, exp_id)
    return ratio_delta_test(units, "likes", "views", alpha, arms)


def ab_poisson_bootstrap_job(spark: SparkSession, base: str, exp_id: int = DEFAULT_EXPERIMENT,
                             replicates: int = 200, alpha: float = 0.05) -> DataFrame:
    units, arms = _default_units(spark, base, exp_id)
    return poisson_bootstrap(units, "likes", "views", replicates, "boot", alpha, arms)


def _welch_columns(pairs: DataFrame, by: tuple[str, ...] = (), n_names=("n0", "n1"),
                   keep: tuple[str, ...] = ()) -> DataFrame:
    se, t, df, p = welch(F.col("n0"), F.col("mean0"), F.col("var0"), F.col("n1"), F.col("mean1"), F.col("var1"))
    return pairs.select(*by, "arm", *keep, F.coalesce("n0", F.lit(0)).cast("bigint").alias(n_names[0]),
                        F.col("n1").cast("bigint").alias(n_names[1]), "mean0", "mean1",
                        (F.col("mean1") - F.col("mean0")).alias("diff"), t.alias("t_stat"), df.alias("df"),
                        p.alias("p_value"))


def ab_smoothed_ctr_test(units: DataFrame, a: float = 5.0) -> DataFrame:
    """Welch test on CTR smoothed toward the unit's arm CTR with weight ``a``."""
    g = units.groupBy("arm").agg(safe_div(F.sum("likes"), F.sum("views")).alias("g"))
    s = units.join(g, "arm").withColumn(
        "smoothed", (F.col("likes") + a * F.col("g")) / (F.col("views") + a))
    m = s.groupBy("arm").agg(F.count(F.lit(1)).alias("n"), F.avg("smoothed").alias("mean"),
                             F.var_samp("smoothed").alias("var"), F.max("g").alias("g"))
    pairs = against_control(m)
    out = _welch_columns(pairs.withColumn("ok", F.col("g0").isNotNull() & F.col("g1").isNotNull()), keep=("ok",))
    return out.select("arm", *[F.when(F.col("ok"), F.col(c)).alias(c) for c in out.columns if c not in ("arm", "ok")])


def ab_smoothed_ctr_test_job(spark: SparkSession, base: str, exp_id: int = DEFAULT_EXPERIMENT,
                             a: float = 5.0) -> DataFrame:
    units, _ = _default_units(spark, base, exp_id)
    return ab_smoothed_ctr_test(units, a)


def ab_bucket_ctr_test(units: DataFrame, buckets: int = 50) -> DataFrame:
    """Welch test on per-bucket CTRs, units hashed into ``buckets`` buckets per arm."""
    b = units.withColumn("bucket", F.pmod(unit_hash("bucket", "user_id"), F.lit(buckets)))
    per = (b.groupBy("arm", "bucket").agg(F.sum("likes").alias("l"), F.sum("views").alias("v"))
           .filter(F.col("v") > 0).select("arm", (F.col("l") / F.col("v")).alias("bctr")))
    pairs = against_control(arm_moments(per, "bctr"))
    return _welch_columns(pairs, n_names=("b0", "b1"))


def ab_bucket_ctr_test_job(spark: SparkSession, base: str, exp_id: int = DEFAULT_EXPERIMENT,
                           buckets: int = 50) -> DataFrame:
    units, _ = _default_units(spark, base, exp_id)
    return ab_bucket_ctr_test(units, buckets)


def ab_linearized_likes_test(units: DataFrame) -> DataFrame:
    """Welch test on likes - kappa * views, kappa the control arm's CTR."""
    kappa = (units.filter(F.col("arm") == CONTROL)
             .agg(safe_div(F.sum("likes"), F.sum("views")).alias("kappa")).scalar())
    s = units.withColumn("lin", F.col("likes") - kappa * F.col("views"))
    m = s.groupBy("arm").agg(F.count(F.lit(1)).alias("n"), F.avg("lin").alias("mean"),
                             F.var_samp("lin").alias("var"))
    return _welch_columns(against_control(m))


def ab_linearized_likes_test_job(spark: SparkSession, base: str, exp_id: int = DEFAULT_EXPERIMENT) -> DataFrame:
    units, _ = _default_units(spark, base, exp_id)
    return ab_linearized_likes_test(units)


def ab_segment_effects(units: DataFrame, assignments: DataFrame, exp_id: int) -> DataFrame:
    """Welch test of user CTR per platform segment (platform of the first logging)."""
    first = (assignments.filter(F.col("exp_id") == exp_id)
             .groupBy("user_id").agg(F.min(F.struct("assigned_at", norm_label("platform").alias("p"))).alias("f"))
             .select("user_id", F.col("f.p").alias("segment")))
    s = units.filter(F.col("ctr").isNotNull()).join(first, "user_id", "left")
    pairs = against_control(arm_moments(s, "ctr", by=("segment",)), by=("segment",))
    se, t, df, p = welch(F.col("n0"), F.col("mean0"), F.col("var0"), F.col("n1"), F.col("mean1"), F.col("var1"))
    return pairs.select("arm", "segment", F.coalesce("n0", F.lit(0)).cast("bigint").alias("n0"),
                        F.col("n1").cast("bigint"), "mean0", "mean1",
                        (F.col("mean1") - F.col("mean0")).alias("diff"), p.alias("p_value"))


def ab_segment_effects_job(spark: SparkSession, base: str, exp_id: int = DEFAULT_EXPERIMENT) -> DataFrame:
    units, _ = _default_units(spark, base, exp_id)
    return ab_segment_effects(units, Tables(spark, base).exp_assignments, exp_id)


def ab_metric_scorecard(units: DataFrame, alpha: float = 0.05, metrics=UNIT_METRICS) -> DataFrame:
    """Every unit metric, each treatment arm against control: lift, Welch p-value, flag."""
    long = units.select("arm", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
    ])).alias("m")).select("arm", "m.metric", "m.value")
    pairs = against_control(arm_moments(long, "value", by=("metric",)), by=("metric",))
    se, t, df, p = welch(F.col("n0"), F.col("mean0"), F.col("var0"), F.col("n1"), F.col("mean1"), F.col("var1"))
    diff = F.col("mean1") - F.col("mean0")
    return pairs.select("arm", "metric", "mean0", "mean1",
                        F.when(F.col("mean0") != 0, diff / F.col("mean0")).alias("lift"),
                        p.alias("p_value"), (p < alpha).alias("significant"))


def ab_metric_scorecard_job(spark: SparkSession, base: str, exp_id: int = DEFAULT_EXPERIMENT,
                            alpha: float = 0.05) -> DataFrame:
    units, _ = _default_units(spark, base, exp_id)
    return ab_metric_scorecard(units, alpha)


def ab_cuped_test(units: DataFrame, pre_units: DataFrame, metric: str = "likes") -> DataFrame:
    """Welch test of ``metric`` after CUPED adjustment with its pre-experiment value.

    y' = y - theta * (x - mean(x)), with x the unit's same metric before the
    experiment (0 when inactive) and theta = cov(y, x) / var(x) over all units.
    The adjustment keeps each arm's expected mean and removes the part of the
    variance explained by pre-period behaviour. ``variance_reduction`` is
    1 - se(adjusted)^2 / se(raw)^2.
    """
    x = pre_units.select("user_id", F.col(metric).cast("double").alias("x"))
    rows = (units.select("user_id", "arm", F.col(metric).cast("double").alias("y"))
            .join(x, "user_id", "left").fillna(0.0, ["x"]))
    # theta and mean(x) are scalar subqueries: one small aggregate each, no join.
    fit = rows.agg(F.covar_samp("y", "x").alias("_c"), F.var_samp("x").alias("_v"), F.avg("x").alias("_mx"))
    theta = fit.select(F.when(F.col("_v") > 0, F.col("_c") / F.col("_v")).otherwise(F.lit(0.0))).scalar()
    mean_x = fit.select("_mx").scalar()
    adj = (rows.withColumn("theta", theta)
           .withColumn("y_adj", F.col("y") - F.col("theta") * (F.col("x") - mean_x)))
    m = adj.groupBy("arm").agg(F.count(F.lit(1)).alias("n"), F.avg("y_adj").alias("mean"),
                               F.var_samp("y_adj").alias("var"), F.var_samp("y").alias("var_raw"),
                               F.max("theta").alias("theta"))
    pairs = against_control(m)
    out = _welch_columns(pairs, keep=("theta1", "var_raw0", "var_raw1", "var0", "var1"))
    se2 = F.col("var0") / F.col("n0") + F.col("var1") / F.col("n1")
    raw2 = F.col("var_raw0") / F.col("n0") + F.col("var_raw1") / F.col("n1")
    return out.select("arm", "n0", "n1", "mean0", "mean1", "diff", F.col("theta1").alias("theta"),
                      F.when(raw2 > 0, 1 - se2 / raw2).alias("variance_reduction"),
                      "t_stat", "df", "p_value")


def ab_cuped_test_job(spark: SparkSession, base: str, exp_id: int = DEFAULT_EXPERIMENT, metric: str = "likes",
                      pre_days: int = 14, as_of=None) -> DataFrame:
    """CUPED test with the ``pre_days`` before the experiment's start as the pre-period."""
    t = Tables(spark, base)
    exp = experiment(t.experiments, exp_id)
    if exp["end_at"] is None and as_of is None:
        as_of = resolve_range(t.feed_actions)[1]
    start, end = period(exp, as_of)
    units = single_arm_units(t.exp_assignments, exp_id)
    actions = clean_actions_between(t.feed_actions, start - dt.timedelta(days=pre_days), as_date(end) + dt.timedelta(days=1))
    during = ab_unit_metrics(units, actions, t.message_actions, exp_id, start, end)
    before = ab_unit_metrics(units, actions, t.message_actions, exp_id,
                             start - dt.timedelta(days=pre_days), start)
    keep = ["user_id", "arm", metric]
    return ab_cuped_test(materialize(during.select(*keep), "cuped_during"),
                         materialize(before.select("user_id", metric), "cuped_before"), metric)


def ab_retention_by_arm(assignments: DataFrame, units: DataFrame, active_days: DataFrame, exp_id: int,
                        as_of, alpha: float = 0.05) -> DataFrame:
    """Day-1 and day-7 retention of each arm's units after their first logging,
    with a two-proportion z-test of day-7 retention against control.

    A unit is retained on day k when it is active (valid feed action or sent
    message) on the UTC day k days after the day of its first logging. Units whose seventh
    day is not over before ``as_of`` are left out: nobody can know yet whether they return.
    """
    first = (assignments.filter(F.col("exp_id") == exp_id)
             .groupBy("user_id").agg(F.to_date(F.min("assigned_at")).alias("a_day")))
    base = units.select("user_id", "arm").join(first.filter(F.date_add("a_day", 7) < F.lit(as_date(as_of))), "user_id")
    hits = (base.join(active_days, "user_id")
            .select("user_id", F.datediff("day", "a_day").alias("k"))
            .filter(F.col("k").isin(1, 7))
            .groupBy("user_id").agg(F.max((F.col("k") == 1).cast("int")).alias("d1"),
                                    F.max((F.col("k") == 7).cast("int")).alias("d7")))
    flags = base.join(hits, "user_id", "left").select(
        "user_id", "arm", F.coalesce("d1", F.lit(0)).alias("d1"), F.coalesce("d7", F.lit(0)).alias("d7"))
    per_arm = flags.groupBy("arm").agg(F.count(F.lit(1)).alias("units"), F.sum("d1").cast("bigint").alias("d1"),
                                       F.sum("d7").cast("bigint").alias("d7"))
    test = proportion_test(flags, "d7", alpha).select(
        "arm", F.col("diff").alias("d7_diff"), F.col("z").alias("d7_z"), F.col("p_value").alias("d7_p_value"))
    return per_arm.join(test, "arm", "left").select(
        F.col("arm").cast("int"), "units", "d1", "d7",
        safe_div(F.col("d1"), F.col("units")).alias("d1_rate"), safe_div(F.col("d7"), F.col("units")).alias("d7_rate"),
        "d7_diff", "d7_z", "d7_p_value")


def ab_retention_by_arm_job(spark: SparkSession, base: str, exp_id: int = DEFAULT_EXPERIMENT, as_of=None) -> DataFrame:
    t = Tables(spark, base)
    units = single_arm_units(t.exp_assignments, exp_id)
    days = activity_days(valid_feed_rows(t.feed_actions), t.message_actions)
    return ab_retention_by_arm(t.exp_assignments, units, days, exp_id, as_of or resolve_range(t.feed_actions)[1])


# ------------------------------------------------- cumulative daily effect

def cumulative_effect(units: DataFrame, actions: DataFrame, start, end) -> DataFrame:
    """Per day of the run and treatment arm: cumulative ratio CTR per arm, the difference's
    delta-method variance and z.

    Sums of squares of each unit's running totals are kept as running sums of
    their changes: a unit only contributes on the days it is active, so the
    work is proportional to active unit-days, not units times days.
    """
    lo, hi = utc_timestamp(start), utc_timestamp(end)
    daily = (actions.filter((F.col("event_time") >= lo) & (F.col("event_time") < hi))
             .join(units.select("user_id", "arm"), "user_id")
             .groupBy("arm", "user_id", "day")
             .agg(F.count_if(F.col("action") == "like").alias("dy"),
                  F.count_if(F.col("action") == "view").alias("dx")))
    w = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    run = daily.select("arm", "day", "dy", "dx", F.sum("dy").over(w).alias("y"), F.sum("dx").over(w).alias("x"))
    prev_y, prev_x = F.col("y") - F.col("dy"), F.col("x") - F.col("dx")
    deltas = run.groupBy("arm", "day").agg(
        F.sum("dy").alias("d_sy"), F.sum("dx").alias("d_sx"),
        F.sum(F.col("y") * F.col("y") - prev_y * prev_y).alias("d_syy"),
        F.sum(F.col("x") * F.col("x") - prev_x * prev_x).alias("d_sxx"),
        F.sum(F.col("x") * F.col("y") - prev_x * prev_y).alias("d_sxy"))
    sizes = units.groupBy("arm").agg(F.count(F.lit(1)).alias("n"))
    days = _days(start, end)
    grid = sizes.select("arm", "n", F.explode(F.array(*[F.lit(d) for d in days])).alias("day"))
    g = grid.join(deltas, ["arm", "day"], "left")
    cw = Window.partitionBy("arm").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cum = g.select("arm", "day", "n", *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(cw).cast("double").alias(c[2:])
                                        for c in ("d_sy", "d_sx", "d_syy", "d_sxx", "d_sxy")])
    n = F.col("n").cast("double")
    vy = (F.col("syy") - F.col("sy") * F.col("sy") / n) / (n - 1)
    vx = (F.col("sxx") - F.col("sx") * F.col("sx") / n) / (n - 1)
    cxy = (F.col("sxy") - F.col("sx") * F.col("sy") / n) / (n - 1)
    r = F.when(F.col("sx") != 0, F.col("sy") / F.col("sx"))
    mx = F.col("sx") / n
    v = F.when((F.col("n") >= 2) & (F.col("sx") != 0), (vy - 2 * r * cxy + r * r * vx) / (n * mx * mx))
    per = cum.select("arm", "day", r.alias("r"), v.alias("v"))
    ctl = per.filter(F.col("arm") == CONTROL).select("day", F.col("r").alias("r0"), F.col("v").alias("v0"))
    trt = per.filter(F.col("arm") != CONTROL).select("arm", "day", F.col("r").alias("r1"), F.col("v").alias("v1"))
    j = trt.join(ctl, "day", "left")
    diff = F.col("r1") - F.col("r0")
    sv = F.col("v0") + F.col("v1")
    return j.select("day", F.col("arm").cast("int"), "r0", "r1", diff.alias("diff"),
                    F.when(sv > 0, diff / F.sqrt(sv)).alias("z"), sv.alias("variance"))


def _days(start, end) -> list[dt.date]:
    s = start.date() if isinstance(start, dt.datetime) else start
    e = end
    if isinstance(e, dt.datetime):
        e = e.date() + (dt.timedelta(days=1) if e.time() != dt.time() else dt.timedelta())
    return [s + dt.timedelta(days=i) for i in range((e - s).days)]


def ab_daily_cumulative_effect_job(spark: SparkSession, base: str, exp_id: int = DEFAULT_EXPERIMENT,
                                   as_of=None) -> DataFrame:
    return cumulative_effect_of(spark, base, exp_id, as_of).drop("variance")


def ab_sequential_test(effect: DataFrame, tau: float = 0.01, alpha: float = 0.05) -> DataFrame:
    """A p-value per day that stays valid however often the experiment is looked at.

    ``effect`` is a cumulative effect with its variance. The likelihood ratio of effects of
    size ``tau`` against none is a martingale without an effect, so the smallest inverse seen
    so far bounds the chance of ever stopping wrongly. Days without a z add nothing.
    """
    v, t2 = F.col("variance"), tau * tau
    inverse = F.when(F.col("z").isNotNull(), F.sqrt((v + t2) / v) * F.exp(-t2 * F.col("diff") ** 2 / (2 * v * (v + t2))))
    so_far = Window.partitionBy("arm").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    tested = effect.select("day", "arm", "diff", F.least(F.lit(1.0), F.min(inverse).over(so_far)).alias("p_always"))
    return tested.withColumn("may_stop", F.col("p_always") < alpha)


def ab_sequential_test_job(spark: SparkSession, base: str, exp_id: int = 101, as_of=None,
                           tau: float = 0.01, alpha: float = 0.05) -> DataFrame:
    return ab_sequential_test(cumulative_effect_of(spark, base, exp_id, as_of), tau, alpha)


def cumulative_effect_of(spark: SparkSession, base: str, exp_id: int, as_of=None) -> DataFrame:
    """``cumulative_effect`` of one experiment over its period."""
    t = Tables(spark, base)
    exp = experiment(t.experiments, exp_id)
    if exp["end_at"] is None and as_of is None:
        as_of = resolve_range(t.feed_actions)[1]
    start, end = period(exp, as_of)
    units = single_arm_units(t.exp_assignments, exp_id)
    actions = clean_actions_between(t.feed_actions, start, as_date(end) + dt.timedelta(days=1))
    return cumulative_effect(units, actions, start, end)


# ------------------------------------------------------------ sample size

def ab_sample_size(actions: DataFrame, start, end, metric: str = "likes", mde: float = 1.0,
                   alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """Units per arm to detect an absolute change ``mde`` of a per-user metric, per os and overall."""
    lo, hi = utc_timestamp(start), utc_timestamp(end)
    kind = "like" if metric == "likes" else "view"
    per_user = (actions.filter((F.col("event_time") >= lo) & (F.col("event_time") < hi))
                .groupBy("user_id")
                .agg(F.count_if(F.col("action") == kind).alias("value"),
                     F.min(F.struct("event_time", slice_label("os_raw").alias("os"))).alias("first")))
    rows = per_user.select(F.col("first.os").alias("os"), F.col("value").cast("double").alias("value"))
    out = rows.rollup("os").agg(F.count(F.lit(1)).alias("users"), F.var_samp("value").alias("variance"),
                                F.grouping("os").alias("whole"))
    k = 2 * (z_quantile(1 - alpha / 2) + z_quantile(power)) ** 2 / (mde * mde)
    return out.select(F.when(F.col("whole") == 1, "all").otherwise(F.col("os")).alias("os"), "users", "variance",
                      F.when(F.col("users") >= 2, F.ceil(F.lit(k) * F.col("variance"))).cast("bigint")
                      .alias("n_per_arm"))


def ab_sample_size_job(spark: SparkSession, base: str, start=None, end=None, metric: str = "likes",
                       mde: float = 1.0) -> DataFrame:
    feed = Tables(spark, base).feed_actions
    actions, s, e = actions_in_range(feed, start, end)
    return ab_sample_size(actions, s, e, metric, mde)


# ------------------------------------------------------------- readout

def experiment_readout(units: DataFrame, assignments: DataFrame, experiments: DataFrame,
                       exp_id: int, arms: list[int]) -> DataFrame:
    """Per treatment arm: users with views, mean user CTR, Welch and Mann-Whitney
    p-values, and the experiment's sample-ratio p-value."""
    viewed = units.filter(F.col("views") > 0)
    w = welch_test(viewed, "ctr").select("arm", F.col("n0").alias("n_control"), F.col("n1").alias("n_treat"),
                                          F.col("mean0").alias("ctr_control"), F.col("mean1").alias("ctr_treat"),
                                          F.col("p_value").alias("t_pvalue"))
    mw = mann_whitney(viewed, "ctr", arms).select("arm", F.col("p_value").alias("mw_pvalue"))
    srm = ab_srm_check(assignments.filter(F.col("exp_id") == exp_id), experiments.filter(F.col("exp_id") == exp_id))
    out = w.join(mw, "arm", "left").withColumn("srm_pvalue", srm.select("p_value").scalar())
    return out.select(F.lit(exp_id).cast("int").alias("exp_id"), F.col("arm").cast("int"), "n_control", "n_treat",
                      "ctr_control", "ctr_treat", "t_pvalue", "mw_pvalue", "srm_pvalue")


def experiment_readout_job(spark: SparkSession, base: str, exp_id: int = DEFAULT_EXPERIMENT,
                           as_of=None) -> DataFrame:
    t = Tables(spark, base)
    units, exp = unit_metrics_for(spark, base, exp_id, as_of)
    units = materialize(units, "experiment_units")  # two tests read them
    return experiment_readout(units, t.exp_assignments, t.experiments, exp_id, [int(g) for g in exp["groups"]])



def ab_sample_size_sql(metric: str = "likes", mde: float = 1.0, alpha: float = 0.05, power: float = 0.8) -> str:
    """DuckDB text of the sample-size report over the feed's day span."""
    k = 2 * (z_quantile(1 - alpha / 2) + z_quantile(power)) ** 2 / (mde * mde)
    kind = "like" if metric == "likes" else "view"
    return f"""
WITH c AS (
  SELECT user_id, lower(trim(action)) AS action, event_time, coalesce(lower(trim(os)), 'unknown') AS os
  FROM feed_actions
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND lower(trim(action)) IN ('view', 'like')
    AND event_time <= received_at AND event_time >= received_at - INTERVAL 7 DAY
  QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY received_at) = 1),
u AS (SELECT user_id, count(*) FILTER (WHERE action = '{kind}')::DOUBLE AS value,
             arg_min(os, (epoch_us(event_time), os)) AS os
      FROM c GROUP BY user_id),
g AS (SELECT os, count(*) AS users, var_samp(value) AS variance FROM u GROUP BY os
      UNION ALL SELECT 'all', count(*), var_samp(value) FROM u)
SELECT os, users, variance,
       CASE WHEN users >= 2 THEN CAST(ceil({k!r} * variance) AS BIGINT) END AS n_per_arm FROM g
"""


AB_SAMPLE_SIZE_SQL = ab_sample_size_sql()


def cumulative_effect_sql(exp_id: int = DEFAULT_EXPERIMENT) -> str:
    """DuckDB text of the cumulative effect, expanding every unit over every day of the run."""
    return f"""
WITH {CLEAN_ACTIONS_CTE},
e AS (SELECT start_at, end_at FROM experiments WHERE exp_id = {exp_id}),
units AS (SELECT user_id, min(exp_group) AS arm FROM exp_assignments WHERE exp_id = {exp_id}
          GROUP BY user_id HAVING min(exp_group) = max(exp_group)),
days AS (SELECT CAST(d AS DATE) AS day FROM e,
         range(CAST(timezone('UTC', e.start_at) AS DATE)::TIMESTAMP,
               CAST(timezone('UTC', e.end_at) AS DATE)::TIMESTAMP, INTERVAL 1 DAY) t(d)),
daily AS (SELECT c.user_id, c.day, count(*) FILTER (WHERE action = 'like') AS dy,
                 count(*) FILTER (WHERE action = 'view') AS dx
          FROM clean c JOIN units USING (user_id), e
          WHERE c.event_time >= e.start_at AND c.event_time < e.end_at GROUP BY 1, 2),
grid AS (SELECT u.user_id, u.arm, d.day FROM units u, days d),
cum AS (SELECT g.arm, g.day,
               sum(coalesce(dy, 0)) OVER (PARTITION BY g.user_id ORDER BY g.day)::DOUBLE AS y,
               sum(coalesce(dx, 0)) OVER (PARTITION BY g.user_id ORDER BY g.day)::DOUBLE AS x
        FROM grid g LEFT JOIN daily USING (user_id, day)),
m AS (SELECT day, arm, count(*) AS n, sum(y) AS sy, sum(x) AS sx, avg(x) AS mx, var_samp(y) AS vy,
             var_samp(x) AS vx, covar_samp(y, x) AS cxy FROM cum GROUP BY 1, 2),
r AS (SELECT day, arm, CASE WHEN sx <> 0 THEN sy / sx END AS r,
             CASE WHEN n >= 2 AND sx <> 0 THEN (vy - 2 * (sy / sx) * cxy + (sy / sx) * (sy / sx) * vx)
                                                / (n * mx * mx) END AS v FROM m)
SELECT t.day, CAST(t.arm AS INTEGER) AS arm, c.r AS r0, t.r AS r1, t.r - c.r AS diff,
       CASE WHEN c.v + t.v > 0 THEN (t.r - c.r) / sqrt(c.v + t.v) END AS z, c.v + t.v AS variance
FROM r t LEFT JOIN r c ON c.day = t.day AND c.arm = 0 WHERE t.arm <> 0
"""


AB_DAILY_CUMULATIVE_EFFECT_SQL = f"SELECT * EXCLUDE (variance) FROM ({cumulative_effect_sql()})"

AB_SEQUENTIAL_TEST_SQL = f"""
WITH l AS (SELECT *, CASE WHEN z IS NOT NULL THEN sqrt(variance / (variance + 0.0001))
                          * exp(0.0001 * diff * diff / (2 * variance * (variance + 0.0001))) END AS ratio
           FROM ({cumulative_effect_sql(101)}))
SELECT day, arm, diff, p_always, p_always < 0.05 AS may_stop
FROM (SELECT *, least(1.0, coalesce(min(1 / ratio) OVER (PARTITION BY arm ORDER BY day), 1.0)) AS p_always FROM l)
"""


def _poisson1_case_sql(u: str) -> str:
    """SQL CASE giving the smallest k >= 0 with P(Poisson(1) <= k) > u (the rule of poisson1_quantile)."""
    parts, k, pmf, cdf = [], 0, math.exp(-1.0), 0.0
    while k <= 20:
        cdf += pmf
        parts.append(f"WHEN {u} < {cdf!r} THEN {k}")
        k += 1
        pmf /= k
    return "CASE " + " ".join(parts) + f" ELSE {k} END"


def ab_poisson_bootstrap_sql(exp_id: int = DEFAULT_EXPERIMENT, replicates: int = 200, alpha: float = 0.05) -> str:
    """DuckDB text of the Poisson bootstrap with the same hashed unit weights."""
    h = "('0x' || substr(md5('boot' || CAST(b AS VARCHAR) || ':' || CAST(user_id AS VARCHAR)), 1, 8))::BIGINT"
    w = _poisson1_case_sql(f"({h} / 4294967296.0)")
    return f"""
WITH um AS ({unit_metrics_sql(exp_id)}),
rep AS (SELECT arm, b, {w} AS w, likes, views FROM um, range(0, {replicates}) t(b)),
s AS (SELECT arm, b, sum(w * likes) AS wy, sum(w * views) AS wx FROM rep GROUP BY 1, 2),
r AS (SELECT arm, b, CASE WHEN wx <> 0 THEN wy::DOUBLE / wx END AS r FROM s),
d AS (SELECT t.arm, t.r - c.r AS d FROM r t LEFT JOIN r c ON c.b = t.b AND c.arm = 0 WHERE t.arm <> 0),
ci AS (SELECT arm, quantile_cont(d, {alpha / 2!r}) AS ci_low, quantile_cont(d, {1 - alpha / 2!r}) AS ci_high,
              count(*) AS replicates_used FROM d WHERE d IS NOT NULL GROUP BY arm),
pt AS (SELECT arm, CASE WHEN sum(views) <> 0 THEN sum(likes)::DOUBLE / sum(views) END AS r FROM um GROUP BY arm),
base AS (SELECT t.arm, t.r - c.r AS diff FROM pt t LEFT JOIN pt c ON c.arm = 0 WHERE t.arm <> 0)
SELECT CAST(base.arm AS INTEGER) AS arm, diff, ci_low, ci_high, coalesce(replicates_used, 0) AS replicates_used
FROM base LEFT JOIN ci USING (arm)
"""


AB_POISSON_BOOTSTRAP_SQL = ab_poisson_bootstrap_sql()

"""User profile history: SCD type 2 versions, as-of lookups and the current dimension.

Profile changes arrive as (user, field, new value, changed_at) rows, possibly
repeated, late or out of order. All three views are derived by Spark from the
whole change log, so reruns and any load order give the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import FEED_KINDS, norm_label
from feedpulse.operators.actions import first_per_key
from feedpulse.operators.calendar import utc_timestamp
from feedpulse.session import work_dir
from feedpulse.sources.store import write_version
from feedpulse.sources.tables import Tables

FIELDS = ("gender", "age", "country", "city", "os")
CHANGE_SCHEMA = "user_id bigint, field string, changed_at timestamp, update_id bigint, new_value string"


def winning_changes(updates: DataFrame) -> DataFrame:
    """One change per (user, field, changed_at): repeats once, the larger update_id wins."""
    ups = updates.select("update_id", "user_id", "field", "new_value", "changed_at").distinct()
    return first_per_key(ups, ["user_id", "field", "changed_at"], [F.col("update_id").desc()])


def _field_value(field: str, value: F.Column) -> F.Column:
    return value.try_cast("int") if field == "age" else value


def _pivot(rows: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, field, set, value) -> one column per field; ``set`` false keeps the base value."""
    aggs = []
    for f in FIELDS:
        pick = F.col("field") == f
        aggs.append(F.max(F.when(pick, F.col("set").cast("int"))).alias(f"_{f}_set"))
        aggs.append(F.max(F.when(pick & F.col("set"), F.col("value"))).alias(f"_{f}_val"))
    return rows.groupBy(*keys).agg(*aggs)


def _apply(base: DataFrame, pivoted: DataFrame, keys: list[str]) -> list[F.Column]:
    cols = []
    for f in FIELDS:
        val = _field_value(f, F.col(f"_{f}_val"))
        cols.append(F.when(F.col(f"_{f}_set") == 1, val).otherwise(F.col(f)).alias(f))
    return cols


# ----------------------------------------------------------- SCD2 history

def profile_versions(users: DataFrame, updates: DataFrame, merge_before_registration: bool = True) -> DataFrame:
    """Versions (user_id, valid_from, valid_to, fields...) of every app_users user.

    The first version starts at registered_at (changes before it are merged
    into it), or, without that merge, at NULL (the beginning of time) with the
    registration values; every later distinct change time starts a new version
    holding all fields as of then. Each field is carried forward with a running ``last``
    over that user's versions and changes, so no version is joined with every
    change.
    """
    base = users.select("user_id", "registered_at", *FIELDS)
    ch = winning_changes(updates).join(base.select("user_id", "registered_at"), "user_id")
    eff = F.greatest("changed_at", "registered_at") if merge_before_registration else F.col("changed_at")
    ch = ch.select("user_id", "field", eff.alias("at"), "changed_at", "update_id", "new_value")
    first = F.col("registered_at") if merge_before_registration else F.lit(None).cast("timestamp")
    starts = ch.select("user_id", "at").unionByName(base.select("user_id", first.alias("at"))).distinct()
    # Each version start and each change become rows of the same (user, field) timeline.
    version_rows = starts.select("user_id", "at", F.explode(F.array(*[F.lit(f) for f in FIELDS])).alias("field"),
                                 F.lit(None).cast("struct<v:string>").alias("chg"), F.lit(1).alias("is_v"),
                                 F.lit(None).cast("timestamp").alias("changed_at"),
                                 F.lit(None).cast("bigint").alias("update_id"))
    change_rows = ch.select("user_id", "at", "field", F.struct(F.col("new_value").alias("v")).alias("chg"),
                            F.lit(0).alias("is_v"), "changed_at", "update_id")
    w = (Window.partitionBy("user_id", "field")
         .orderBy("at", "is_v", "changed_at", "update_id").rowsBetween(Window.unboundedPreceding, 0))
    timeline = version_rows.unionByName(change_rows).withColumn(
        "latest", F.last("chg", ignorenulls=True).over(w))
    at_versions = timeline.filter("is_v = 1").select(
        "user_id", "at", "field", F.col("latest").isNotNull().alias("set"), F.col("latest.v").alias("value"))
    pivoted = _pivot(at_versions, ["user_id", "at"])
    out = pivoted.join(base, "user_id")
    nxt = F.lead("at").over(Window.partitionBy("user_id").orderBy("at"))
    return out.select("user_id", F.col("at").alias("valid_from"), nxt.alias("valid_to"),
                      *_apply(base, pivoted, ["user_id", "at"]))


def profile_history_scd2(users: DataFrame, updates: DataFrame) -> DataFrame:
    """SCD2 history: one row per user and validity interval, the last one current."""
    v = profile_versions(users, updates, merge_before_registration=True)
    return v.select("user_id", "valid_from", "valid_to", "gender", "age", "country", "city", "os",
                    F.col("valid_to").isNull().alias("is_current"))


def profile_history_scd2_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Store the history after all changes as the newest version of the table ``target`` and return it."""
    t = Tables(spark, base)
    target = target or work_dir(spark, "profile_history")
    return write_version(profile_history_scd2(t.app_users, t.profile_updates), target)


PROFILE_HISTORY_SCD2_SQL = """
WITH ups AS (SELECT DISTINCT update_id, user_id, field, new_value, changed_at FROM profile_updates),
w AS (SELECT * FROM ups QUALIFY row_number() OVER (PARTITION BY user_id, field, changed_at
                                                    ORDER BY update_id DESC) = 1),
ch AS (SELECT w.user_id, w.field, greatest(w.changed_at, u.registered_at) AS vfrom, w.changed_at, w.update_id,
              w.new_value FROM w JOIN app_users u USING (user_id)),
v AS (SELECT DISTINCT user_id, vfrom FROM (SELECT user_id, vfrom FROM ch UNION ALL
      SELECT user_id, registered_at FROM app_users)),
val AS (SELECT v.user_id, v.vfrom, f.field,
               (SELECT c.new_value FROM ch c WHERE c.user_id = v.user_id AND c.field = f.field AND c.vfrom <= v.vfrom
                ORDER BY c.vfrom DESC, c.changed_at DESC, c.update_id DESC LIMIT 1) AS value,
               EXISTS (SELECT 1 FROM ch c WHERE c.user_id = v.user_id AND c.field = f.field AND c.vfrom <= v.vfrom) AS is_set
        FROM v, (VALUES ('gender'), ('age'), ('country'), ('city'), ('os')) f(field)),
p AS (SELECT user_id, vfrom,
             bool_or(is_set) FILTER (WHERE field = 'gender') AS g_s, max(value) FILTER (WHERE field = 'gender') AS g_v,
             bool_or(is_set) FILTER (WHERE field = 'age') AS a_s, max(value) FILTER (WHERE field = 'age') AS a_v,
             bool_or(is_set) FILTER (WHERE field = 'country') AS co_s, max(value) FILTER (WHERE field = 'country') AS co_v,
             bool_or(is_set) FILTER (WHERE field = 'city') AS ci_s, max(value) FILTER (WHERE field = 'city') AS ci_v,
             bool_or(is_set) FILTER (WHERE field = 'os') AS o_s, max(value) FILTER (WHERE field = 'os') AS o_v
      FROM val GROUP BY 1, 2)
SELECT p.user_id, p.vfrom AS valid_from, lead(p.vfrom) OVER (PARTITION BY p.user_id ORDER BY p.vfrom) AS valid_to,
       CASE WHEN g_s THEN g_v ELSE u.gender END AS gender,
       CASE WHEN a_s THEN TRY_CAST(a_v AS INTEGER) ELSE u.age END AS age,
       CASE WHEN co_s THEN co_v ELSE u.country END AS country,
       CASE WHEN ci_s THEN ci_v ELSE u.city END AS city,
       CASE WHEN o_s THEN o_v ELSE u.os END AS os,
       lead(p.vfrom) OVER (PARTITION BY p.user_id ORDER BY p.vfrom) IS NULL AS is_current
FROM p JOIN app_users u USING (user_id)
"""


# ---------------------------------------------------------- as-of lookup

def actions_with_profile_asof(feed: DataFrame, users: DataFrame, updates: DataFrame) -> DataFrame:
    """Each clean action with the acting user's profile as of its event time.

    Profile versions are few per user, so actions are joined to their user's
    versions on user_id with the interval as join condition; adaptive execution
    splits the partition of a very active user.
    """
    ok = (F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
          & F.coalesce(norm_label("action").isin(*FEED_KINDS), F.lit(False)))
    actions = first_per_key(feed.filter(ok), ["action_id"], [F.col("received_at")]).select(
        "action_id", "user_id", "event_time", norm_label("action").alias("action"))
    versions = profile_versions(users, updates, merge_before_registration=False)
    v = versions.alias("v")
    a = actions.alias("a")
    cond = ((F.col("a.user_id") == F.col("v.user_id"))
            & (F.col("v.valid_from").isNull() | (F.col("v.valid_from") <= F.col("a.event_time")))
            & (F.col("v.valid_to").isNull() | (F.col("a.event_time") < F.col("v.valid_to"))))
    return a.join(v, cond, "left").select("a.action_id", "a.user_id", "a.event_time", "a.action",
                                          *[F.col(f"v.{f}") for f in FIELDS])


def actions_with_profile_asof_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return actions_with_profile_asof(t.feed_actions, t.app_users, t.profile_updates)


ACTIONS_WITH_PROFILE_ASOF_SQL = """
WITH a AS (SELECT action_id, user_id, event_time, lower(trim(action)) AS action FROM feed_actions
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND lower(trim(action)) IN ('view', 'like')
           QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY received_at) = 1),
ups AS (SELECT DISTINCT update_id, user_id, field, new_value, changed_at FROM profile_updates),
w AS (SELECT * FROM ups QUALIFY row_number() OVER (PARTITION BY user_id, field, changed_at
                                                    ORDER BY update_id DESC) = 1),
last_change AS (
  SELECT a.action_id, w.field, arg_max_null(w.new_value, (epoch_us(w.changed_at), w.update_id)) AS value
  FROM a JOIN w ON w.user_id = a.user_id AND w.changed_at <= a.event_time GROUP BY 1, 2),
p AS (SELECT action_id, max(value) FILTER (WHERE field = 'gender') AS g_v, bool_or(field = 'gender') AS g_s,
             max(value) FILTER (WHERE field = 'age') AS a_v, bool_or(field = 'age') AS a_s,
             max(value) FILTER (WHERE field = 'country') AS co_v, bool_or(field = 'country') AS co_s,
             max(value) FILTER (WHERE field = 'city') AS ci_v, bool_or(field = 'city') AS ci_s,
             max(value) FILTER (WHERE field = 'os') AS o_v, bool_or(field = 'os') AS o_s
      FROM last_change GROUP BY 1)
SELECT a.action_id, a.user_id, a.event_time, a.action,
       CASE WHEN u.user_id IS NULL THEN NULL WHEN coalesce(g_s, false) THEN g_v ELSE u.gender END AS gender,
       CASE WHEN u.user_id IS NULL THEN NULL WHEN coalesce(a_s, false) THEN TRY_CAST(a_v AS INTEGER) ELSE u.age END AS age,
       CASE WHEN u.user_id IS NULL THEN NULL WHEN coalesce(co_s, false) THEN co_v ELSE u.country END AS country,
       CASE WHEN u.user_id IS NULL THEN NULL WHEN coalesce(ci_s, false) THEN ci_v ELSE u.city END AS city,
       CASE WHEN u.user_id IS NULL THEN NULL WHEN coalesce(o_s, false) THEN o_v ELSE u.os END AS os
FROM a LEFT JOIN p USING (action_id) LEFT JOIN app_users u ON u.user_id = a.user_id
"""


# ---------------------------------------------------------- current upsert

CURRENT_COLUMNS = ["user_id", "registered_at", "gender", "age", "country", "city", "os", "source", "updated_at"]


def latest_changes(changes: DataFrame) -> DataFrame:
    """Latest change per (user, field) by (changed_at, update_id); a pure max, so
    merging partial results in any order gives the same answer."""
    return (changes.groupBy("user_id", "field")
            .agg(F.max(F.struct("changed_at", "update_id", "new_value")).alias("c"))
            .select("user_id", "field", "c.changed_at", "c.update_id", "c.new_value"))


def current_profiles(users: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the latest change of each field to the user dimension."""
    rows = latest.select("user_id", "field", F.lit(True).alias("set"), F.col("new_value").alias("value"),
                         "changed_at")
    piv = _pivot(rows, ["user_id"]).join(
        latest.groupBy("user_id").agg(F.max("changed_at").alias("updated_at")), "user_id")
    base = users.select("user_id", "registered_at", *FIELDS, "source")
    out = base.join(piv, "user_id", "left")
    return out.select("user_id", "registered_at", *_apply(base, piv, ["user_id"]), "source", "updated_at")


def profile_current_upsert(users: DataFrame, updates: DataFrame, as_of=None) -> DataFrame:
    """Each user's current fields after all changes loaded before ``as_of``."""
    ups = updates
    if as_of is not None:
        ups = ups.filter(F.col("loaded_at") < utc_timestamp(as_of))
    return current_profiles(users, latest_changes(ups.select(
        "user_id", "field", "changed_at", "update_id", "new_value").distinct()))


def profile_current_upsert_job(spark: SparkSession, base: str, as_of=None, target: str | None = None) -> DataFrame:
    """Store the dimension after all changes as the newest version of the table ``target`` and return it."""
    t = Tables(spark, base)
    target = target or work_dir(spark, "user_current")
    return write_version(profile_current_upsert(t.app_users, t.profile_updates, as_of), target).select(*CURRENT_COLUMNS)


PROFILE_CURRENT_UPSERT_SQL = """
WITH ups AS (SELECT DISTINCT update_id, user_id, field, new_value, changed_at FROM profile_updates),
l AS (SELECT user_id, field, arg_max_null(new_value, (epoch_us(changed_at), update_id)) AS value, max(changed_at) AS last_at
      FROM ups GROUP BY 1, 2),
p AS (SELECT user_id, max(last_at) AS updated_at,
             max(value) FILTER (WHERE field = 'gender') AS g_v, bool_or(field = 'gender') AS g_s,
             max(value) FILTER (WHERE field = 'age') AS a_v, bool_or(field = 'age') AS a_s,
             max(value) FILTER (WHERE field = 'country') AS co_v, bool_or(field = 'country') AS co_s,
             max(value) FILTER (WHERE field = 'city') AS ci_v, bool_or(field = 'city') AS ci_s,
             max(value) FILTER (WHERE field = 'os') AS o_v, bool_or(field = 'os') AS o_s
      FROM l GROUP BY 1)
SELECT u.user_id, u.registered_at,
       CASE WHEN coalesce(g_s, false) THEN g_v ELSE u.gender END AS gender,
       CASE WHEN coalesce(a_s, false) THEN TRY_CAST(a_v AS INTEGER) ELSE u.age END AS age,
       CASE WHEN coalesce(co_s, false) THEN co_v ELSE u.country END AS country,
       CASE WHEN coalesce(ci_s, false) THEN ci_v ELSE u.city END AS city,
       CASE WHEN coalesce(o_s, false) THEN o_v ELSE u.os END AS os,
       u.source, p.updated_at
FROM app_users u LEFT JOIN p USING (user_id)
"""

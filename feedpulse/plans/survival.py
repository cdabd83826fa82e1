"""How long users stay, per acquisition source and experiment arm.

Counting only those who left makes short stays look typical, and taking the active ones as
lost makes recent users look worse. The Kaplan-Meier estimate uses both: everybody counts as
long as they were watched. A user has left on an active day that no other follows within
``idle`` days, so the last ``idle`` days of the data can't tell yet. The log-rank test says whether
the segments of a dimension differ.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import slice_label, utc_day
from feedpulse.functions.stats import chi2_upper_p
from feedpulse.operators.actions import activity_days, clean_actions, unique_messages
from feedpulse.sources.tables import Tables


def watched_users(users: DataFrame, assignments: DataFrame) -> DataFrame:
    """Who is followed from which day: dimension, segment, user_id, start.

    Users by acquisition source from their registration; units of each experiment by arm from
    their first logging, unless they were logged in several arms.
    """
    sources = users.select(F.lit("source").alias("dimension"), slice_label("source").alias("segment"), "user_id", utc_day("registered_at").alias("start"))
    arms = assignments.groupBy("exp_id", "user_id").agg(F.min("exp_group").alias("arm"), F.max("exp_group").alias("other"), F.min("assigned_at").alias("first"))
    return sources.unionByName(arms.where("arm = other").select(
        F.concat(F.lit("exp_"), F.col("exp_id").cast("string")).alias("dimension"), F.col("arm").cast("string").alias("segment"), "user_id", utc_day("first").alias("start")))


def stays(watched: DataFrame, active: DataFrame, idle: int = 7) -> DataFrame:
    """Life table: users per dimension, segment and length of stay in days, and how many of them left then.

    ``active`` has the distinct active days of each user. Only starts between the first active day of anyone
    and ``idle`` days before the last count.
    """
    day = F.unix_date("day")
    first, last = active.agg(F.min(day), F.max(day)).first()
    until = None if last is None else last - idle
    start = F.unix_date("start")
    # A user's active days are no more than the calendar has.
    days = active.groupBy("user_id").agg(F.sort_array(F.collect_set(day)).alias("days"))
    followed = watched.where(start.between(first, until)).join(days, "user_id", "left").withColumn("from", start)
    goes_on = lambda state, d: state["open"] & (d - state["at"] <= idle)
    later = F.filter(F.coalesce("days", F.array().cast("array<int>")), lambda d: d > F.col("from"))
    end = F.aggregate(later, F.struct(F.col("from").alias("at"), F.lit(True).alias("open")), lambda state, d: F.struct(
        F.when(goes_on(state, d), d).otherwise(state["at"]).alias("at"), goes_on(state, d).alias("open")))["at"]
    stay = followed.select("dimension", "segment", (F.least(end, F.lit(until)) - F.col("from")).alias("days"), (end <= until).alias("left"))
    return stay.groupBy("dimension", "segment", "days").agg(F.count(F.lit(1)).alias("users"), F.count_if("left").alias("leavers"))


def log_rank(at_risk: np.ndarray, leavers: np.ndarray) -> float | None:
    """Chi-square of the log-rank test over segments, from tables with a row per segment and a column per day."""
    risk, left = at_risk.sum(axis=0), leavers.sum(axis=0)
    share = at_risk / risk
    surplus = (leavers - left * share).sum(axis=1)[:-1]
    weight = left * (risk - left) / np.maximum(risk - 1, 1)
    covariance = (np.diag((weight * share).sum(axis=1)) - (weight * share) @ share.T)[:-1, :-1]
    if not len(surplus) or np.linalg.matrix_rank(covariance) < len(surplus):
        return None
    return float(surplus @ np.linalg.solve(covariance, surplus))


def _curves(life: pd.DataFrame) -> pd.DataFrame:
    """All curves of one dimension. Its life table has at most a row per segment and day."""
    wide = life.pivot(index="segment", columns="days", values=["users", "leavers"]).fillna(0)
    if 0 not in wide["users"].columns:
        wide[("users", 0)] = wide[("leavers", 0)] = 0.0
    users, leavers = wide["users"].sort_index(axis=1), wide["leavers"].sort_index(axis=1)
    at_risk = users.iloc[:, ::-1].cumsum(axis=1).iloc[:, ::-1]
    survival = (1 - leavers / at_risk.where(at_risk > 0, 1)).cumprod(axis=1)
    out = pd.concat({"at_risk": at_risk.stack(), "leavers": leavers.stack(), "survival": survival.stack()}, axis=1).reset_index()
    out = out[(out["leavers"] > 0) | (out["days"] == 0)]
    out["dimension"], out["chi2"], out["df"] = life["dimension"].iloc[0], log_rank(at_risk.to_numpy(float), leavers.to_numpy(float)), len(users) - 1
    return out[["dimension", "segment", "days", "at_risk", "leavers", "survival", "chi2", "df"]]


def survival_curves(life: DataFrame) -> DataFrame:
    """Kaplan-Meier estimates of each segment at the days on which its users left, from the table of ``stays``."""
    found = life.groupBy("dimension").applyInPandas(
        _curves, "dimension string, segment string, days int, at_risk long, leavers long, survival double, chi2 double, df int")
    return found.withColumn("p_value", chi2_upper_p(F.col("chi2"), F.col("df"))).drop("chi2", "df")


def user_survival_curves_job(spark: SparkSession, base: str, idle: int = 7) -> DataFrame:
    t = Tables(spark, base)
    active = activity_days(clean_actions(t.feed_actions), unique_messages(t.message_actions, ["sender_id", "sent_at"]))
    return survival_curves(stays(watched_users(t.app_users, t.exp_assignments), active, idle))

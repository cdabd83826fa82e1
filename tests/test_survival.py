"""Survival curves against a worked example and a plain computation."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from feedpulse.operators.actions import activity_days, clean_actions
from feedpulse.plans import survival
from feedpulse.sources.tables import Tables
from table_folders import data_dir


def test_worked_example(spark):
    """Two segments of five; a plus marks users who had not left: a 1, 3, 3+, 5, 8+; b 2, 4+, 6, 9, 9."""
    life = [("d", "a", 1, 1, 1), ("d", "a", 3, 2, 1), ("d", "a", 5, 1, 1), ("d", "a", 8, 1, 0),
            ("d", "b", 2, 1, 1), ("d", "b", 4, 1, 0), ("d", "b", 6, 1, 1), ("d", "b", 9, 2, 2), ("one", "x", 0, 3, 3)]
    rows = survival.survival_curves(spark.createDataFrame(life, "dimension string, segment string, days int, users long, leavers long")).collect()
    found = {(r["segment"], r["days"]): (r["at_risk"], r["leavers"], r["survival"]) for r in rows}
    close = pytest.approx
    assert found == {("a", 0): (5, 0, 1), ("a", 1): (5, 1, close(0.8)), ("a", 3): (4, 1, close(0.6)), ("a", 5): (2, 1, close(0.3)),
                     ("b", 0): (5, 0, 1), ("b", 2): (5, 1, close(0.8)), ("b", 6): (3, 1, close(0.8 * 2 / 3)), ("b", 9): (2, 2, 0), ("x", 0): (3, 3, 0)}
    # By hand: expected leavers of a are the sums of a's shares of those at risk on each day with leavers.
    shares = [5 / 10, 4 / 9, 4 / 8, 2 / 5, 1 / 4, 0]
    variance = sum(p * (1 - p) for p in shares)  # one leaver on each day but the last, when nobody of a is left
    chi2 = (3 - sum(shares)) ** 2 / variance
    assert survival.log_rank(np.array([[5, 4, 4, 2, 1, 0], [5, 5, 4, 3, 3, 2.]]), np.array([[1, 0, 1, 1, 0, 0], [0, 1, 0, 0, 1, 2.]])) == close(chi2)
    p = {r["segment"]: r["p_value"] for r in rows}
    assert p["a"] == p["b"] and 0 < p["a"] < 1 and p["x"] is None


def test_job_equals_a_plain_computation(spark):
    t = Tables(spark, data_dir())
    days = defaultdict(set)
    for r in activity_days(clean_actions(t.feed_actions), t.message_actions).collect():
        days[r["user_id"]].add(r["day"])
    everyone = set().union(*days.values())
    first, until = min(everyone), max(everyone) - dt.timedelta(days=7)
    stays = defaultdict(list)
    for r in survival.watched_users(t.app_users, t.exp_assignments).collect():
        if first <= r["start"] <= until:
            at = r["start"]
            while near := [d for d in days[r["user_id"]] if at < d <= at + dt.timedelta(days=7)]:
                at = min(near)
            stays[r["dimension"], r["segment"]].append(((min(at, until) - r["start"]).days, at <= until))
    expected = {}
    for key, users in stays.items():
        alive = 1.0
        for day in sorted({0} | {n for n, left in users if left}):
            risk, left = sum(n >= day for n, _ in users), sum(n == day and left for n, left in users)
            alive *= 1 - left / risk
            expected[*key, day] = (risk, left, pytest.approx(alive))
    rows = survival.user_survival_curves_job(spark, data_dir()).collect()
    assert {(r["dimension"], r["segment"], r["days"]): (r["at_risk"], r["leavers"], r["survival"]) for r in rows} == expected
    assert len({(r["dimension"], r["p_value"]) for r in rows}) == len({r["dimension"] for r in rows}) > 2


def test_no_activity(spark):
    watched = spark.createDataFrame([("d", "a", 1, dt.date(2026, 2, 2))], "dimension string, segment string, user_id long, start date")
    assert survival.survival_curves(survival.stays(watched, spark.createDataFrame([], "user_id long, day date"))).collect() == []

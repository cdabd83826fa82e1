"""Interactions between experiments against a plain computation, and one planted in made-up users."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from statistics import NormalDist, mean, variance

import pytest
from pyspark.sql import functions as F

from feedpulse.operators.actions import clean_actions
from feedpulse.plans import interactions
from feedpulse.sources.tables import Tables
from table_folders import data_dir

END = dt.datetime(2026, 3, 16)


def test_equals_a_plain_computation(spark):
    t = Tables(spark, data_dir())
    at = lambda c: F.unix_micros(c).alias(c)
    exps = {r["exp_id"]: r for r in t.experiments.withColumn("end_at", F.coalesce("end_at", F.lit("2026-03-16").cast("timestamp"))).select(
        "exp_id", at("start_at"), at("end_at"), "groups").collect()}
    arms = defaultdict(set)
    for r in t.exp_assignments.collect():
        arms[r["exp_id"], r["user_id"]].add(r["exp_group"])
    acts = defaultdict(list)
    for r in clean_actions(t.feed_actions).select("user_id", "action", at("event_time")).collect():
        acts[r["user_id"]].append((r["event_time"], r["action"]))
    expected = {}
    for a, x in exps.items():
        for b, y in exps.items():
            lo, hi = max(x["start_at"], y["start_at"]), min(x["end_at"], y["end_at"])
            if a >= b or lo >= hi:
                continue
            cells = defaultdict(list)
            for user, log in acts.items():
                i, j = arms[a, user], arms[b, user]
                kinds = [k for at, k in log if lo <= at < hi]
                if len(i) == len(j) == 1 and "view" in kinds:
                    cells[min(i), min(j)].append(kinds.count("like") / kinds.count("view"))
            for i in filter(None, x["groups"]):
                for j in filter(None, y["groups"]):
                    four = [cells[k] for k in ((i, 0), (0, 0), (i, j), (0, j))]
                    change = mean(four[2]) - mean(four[3]) - mean(four[0]) + mean(four[1]) if all(four) else None
                    spread = sum(variance(c) / len(c) for c in four) ** 0.5 if min(map(len, four)) > 1 else 0
                    p = 2 * (1 - NormalDist().cdf(abs(change / spread))) if spread else None
                    expected[a, b, i, j] = (sum(map(len, four)), change, p)
    rows = interactions.ab_experiment_interactions_job(spark, data_dir()).collect()
    found = {(r["exp_a"], r["exp_b"], r["arm_a"], r["arm_b"]): (r["users"], r["interaction"], r["p_value"]) for r in rows}
    assert found.keys() == expected.keys() and found
    close = lambda value: value if value is None else pytest.approx(value, abs=1e-9)
    assert found == {k: (n, close(change), close(p)) for k, (n, change, p) in expected.items()}
    tested = sorted((k for k in expected if expected[k][2] is not None), key=lambda k: (expected[k][2], k))
    adjusted, least = dict.fromkeys(expected), 0.0
    for rank, key in enumerate(tested):
        least = adjusted[key] = max(least, min(1.0, expected[key][2] * (len(tested) - rank)))
    assert tested
    assert {(r["exp_a"], r["exp_b"], r["arm_a"], r["arm_b"]): r["p_adjusted"] for r in rows} == {k: close(p) for k, p in adjusted.items()}


def test_planted_interaction_and_dependent_split(spark):
    """Users like every second post only with both changes; a third experiment copies the arms of the first."""
    start = dt.datetime(2026, 3, 1)
    experiments = spark.createDataFrame([(k, start, None, [0, 1]) for k in (1, 2, 3)], "exp_id int, start_at timestamp, end_at timestamp, groups array<int>")
    users = spark.range(4000).select(F.col("id").alias("user_id"))
    arm = {1: F.col("user_id") % 2, 2: F.floor(F.col("user_id") / 2) % 2, 3: F.col("user_id") % 2}
    logged = users.select("user_id", F.explode(F.array(*(F.struct(F.lit(k).alias("exp_id"), a.cast("int").alias("exp_group")) for k, a in arm.items()))).alias("x")).select("user_id", "x.*")
    when = F.lit(start + dt.timedelta(days=1)).alias("event_time")
    liked = users.where((arm[1] == 1) & (arm[2] == 1) & (F.floor(F.col("user_id") / 4) % 2 == 0) | (F.col("user_id") % 97 < 4))
    actions = users.select("user_id", F.lit("view").alias("action"), when).union(liked.select("user_id", F.lit("like"), when))
    rows = {(r["exp_a"], r["exp_b"]): r for r in interactions.ab_experiment_interactions(experiments, logged, actions, END).collect()}
    assert rows[1, 2]["split_ok"] and rows[1, 2]["interaction"] > 0.4 and rows[1, 2]["p_adjusted"] < 1e-9
    assert rows[1, 3]["split_ok"] is False and rows[1, 3]["p_value"] is None and rows[1, 3]["effect_with"] is None
    assert interactions.ab_experiment_interactions(experiments.where("exp_id = 1"), logged, actions, END).collect() == []

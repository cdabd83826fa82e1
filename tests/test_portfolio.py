"""Verdicts on all experiments agree with the single tests, and reruns replace only their own."""

from __future__ import annotations

import os

import pytest

from feedpulse.plans import experiments, portfolio
from feedpulse.sources.tables import Tables
from table_folders import data_dir

METRICS = {"ctr": "ctr", "likes_per_user": "likes", "messages_per_user": "messages_sent"}


def test_agrees_with_the_single_tests(spark):
    found = {(r["exp_id"], r["arm"]): r for r in portfolio.experiment_portfolio_run_job(spark, data_dir()).collect()}
    for e in Tables(spark, data_dir()).experiments.collect():
        single = experiments.ab_welch_test_job(spark, data_dir(), e["exp_id"], METRICS[e["primary_metric"]]).collect()
        assert {a for x, a in found if x == e["exp_id"]} == {r["arm"] for r in single}
        for r in single:
            row = found[e["exp_id"], r["arm"]]
            assert (row["n0"], row["n1"]) == (r["n0"], r["n1"])
            assert [row[c] for c in ("mean0", "mean1", "p_value")] == pytest.approx([r[c] for c in ("mean0", "mean1", "p_value")])


def test_verdicts(spark):
    """Made-up experiments: three arms of which one has no units, and one with far too few units in an arm."""
    plan = spark.createDataFrame([(1, [0, 1, 2, 3], [0.25] * 4, "ctr"), (2, [0, 1], [0.5, 0.5], "ctr")],
                                 "exp_id int, groups array<int>, weights array<double>, primary_metric string")
    level = {(1, 0): 1.0, (1, 1): 2.0, (1, 2): 1.001, (2, 0): 1.0, (2, 1): 2.0}
    values = [(e, a, v + i % 10 / 10) for (e, a), v in level.items() for i in range(10 if (e, a) == (2, 1) else 100)]
    logged = [(n, e, a) for n, (e, a, _) in enumerate(values) if e == 2]  # experiment 1 has no sizes to check
    found = portfolio.experiment_portfolio_run(
        plan, spark.createDataFrame(logged, "user_id bigint, exp_id int, exp_group int"),
        spark.createDataFrame(values, "exp_id int, arm int, value double")).collect()
    rows = {(r["exp_id"], r["arm"]): r for r in found}
    assert {k: r["verdict"] for k, r in rows.items()} == {
        (1, 1): "better", (1, 2): "no_difference", (1, 3): "unknown", (2, 1): "invalid"}
    assert rows[1, 1]["p_adjusted"] == pytest.approx(2 * rows[1, 1]["p_value"])
    assert rows[1, 2]["p_adjusted"] == pytest.approx(rows[1, 2]["p_value"])
    assert (rows[1, 3]["n1"], rows[1, 3]["mean1"], rows[1, 3]["p_adjusted"]) == (0, None, None)


def test_rerun_replaces_only_its_own_verdicts(spark, scratch_dir):
    run = lambda as_of: portfolio.experiment_portfolio_run_job(spark, data_dir("sf0.001"), as_of, scratch_dir).count()
    assert (run("2026-02-10"), run("2026-03-01"), run("2026-02-10")) == (3, 6, 3)
    assert sorted(os.listdir(scratch_dir)) == ["as_of=2026-02-10", "as_of=2026-03-01"]
    assert spark.read.parquet(scratch_dir).count() == 9

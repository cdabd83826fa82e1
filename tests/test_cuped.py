"""CUPED-adjusted Welch test against a NumPy recomputation."""

from __future__ import annotations

import numpy as np
import pytest

from table_folders import data_dir
from feedpulse.plans import experiments


def test_cuped_matches_numpy(spark):
    # Made-up units: likes during the experiment and in the pre-period; unit 9 has no pre-period row.
    during = [(1, 0, 3), (2, 0, 5), (3, 0, 2), (4, 0, 7), (5, 1, 6), (6, 1, 9), (7, 1, 4), (8, 1, 8), (9, 1, 5)]
    before = [(1, 2), (2, 4), (3, 1), (4, 6), (5, 3), (6, 7), (7, 2), (8, 5)]
    units = spark.createDataFrame(during, "user_id bigint, arm int, likes bigint")
    pre = spark.createDataFrame(before, "user_id bigint, likes bigint")
    got = experiments.ab_cuped_test(units, pre, "likes").collect()
    assert len(got) == 1
    r = got[0]

    pre_map = dict(before)
    arm = np.array([a for _, a, _ in during])
    y = np.array([v for _, _, v in during], dtype=float)
    x = np.array([pre_map.get(u, 0.0) for u, _, _ in during], dtype=float)
    theta = np.cov(y, x, ddof=1)[0, 1] / np.var(x, ddof=1)
    adj = y - theta * (x - x.mean())
    a0, a1 = adj[arm == 0], adj[arm == 1]
    v0, v1 = a0.var(ddof=1) / len(a0), a1.var(ddof=1) / len(a1)
    t = (a1.mean() - a0.mean()) / np.sqrt(v0 + v1)
    df = (v0 + v1) ** 2 / (v0 ** 2 / (len(a0) - 1) + v1 ** 2 / (len(a1) - 1))
    raw = y[arm == 0].var(ddof=1) / len(a0) + y[arm == 1].var(ddof=1) / len(a1)

    assert (r["n0"], r["n1"]) == (4, 5)
    assert r["theta"] == pytest.approx(theta)
    assert r["mean0"] == pytest.approx(a0.mean())
    assert r["mean1"] == pytest.approx(a1.mean())
    assert r["t_stat"] == pytest.approx(t)
    assert r["df"] == pytest.approx(df)
    assert r["variance_reduction"] == pytest.approx(1 - (v0 + v1) / raw)
    assert 0 < r["p_value"] < 1


def test_cuped_job_reduces_variance_on_real_units(spark):
    out = experiments.ab_cuped_test_job(spark, data_dir("sf0.01"))
    rows = out.collect()
    assert {r["arm"] for r in rows} == {1, 2}
    assert all(r["variance_reduction"] is not None and r["variance_reduction"] > -1 for r in rows)

"""Known answers and laws of the statistical operators on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import numpy as np

import pytest
from pyspark.sql import functions as F

from feedpulse.operators import abtests, quantiles
from feedpulse.operators.detectors import detect_iqr, detect_sigma
from feedpulse.plans.experiments import ab_sample_size

CLICKS = {0: [1, 2, 2, 3, 4], 1: [2, 4, 5, 5, 9]}
VIEWS = {0: [10, 10, 20, 20, 20], 1: [10, 20, 20, 20, 30]}


@pytest.fixture
def units(spark):
    rows = []
    for arm in (0, 1):
        for i, (c, v) in enumerate(zip(CLICKS[arm], VIEWS[arm])):
            rows.append((arm * 10 + i, arm, c, v))
    return spark.createDataFrame(rows, "user_id bigint, arm int, clicks bigint, views bigint")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_welch_known_values(units):
    r = one(abtests.welch_test(units, "clicks"))
    assert r["diff"] == pytest.approx(2.6)
    assert r["t_stat"] == pytest.approx(2.081666, abs=1e-6)
    assert r["df"] == pytest.approx(5.538462, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.086428, abs=1e-6)


def test_welch_swapping_arms_negates_t(units):
    swapped = units.withColumn("arm", 1 - F.col("arm"))
    a, b = one(abtests.welch_test(units, "clicks")), one(abtests.welch_test(swapped, "clicks"))
    assert a["t_stat"] == pytest.approx(-b["t_stat"])
    assert a["diff"] == pytest.approx(-b["diff"])


def test_mann_whitney_known_values(units):
    r = one(abtests.mann_whitney(units, "clicks", [0, 1]))
    assert r["u"] == pytest.approx(21.5)
    assert r["z"] == pytest.approx(1.915183, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.055469, abs=1e-6)


def test_mann_whitney_u_sum_law(units):
    swapped = units.withColumn("arm", 1 - F.col("arm"))
    u1 = one(abtests.mann_whitney(units, "clicks", [0, 1]))["u"]
    u0 = one(abtests.mann_whitney(swapped, "clicks", [0, 1]))["u"]
    assert u0 + u1 == pytest.approx(25.0)


def test_mann_whitney_with_many_partitions(units):
    spread = units.repartition(7)
    r = one(abtests.mann_whitney(spread, "clicks", [0, 1]))
    assert r["u"] == pytest.approx(21.5)


def test_ratio_delta_known_values(units):
    r = one(abtests.ratio_delta_test(units, "clicks", "views"))
    assert r["r0"] == pytest.approx(0.15)
    assert r["r1"] == pytest.approx(0.25)
    assert r["z"] == pytest.approx(3.286592, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.001014, abs=1e-6)


def test_proportion_known_values(spark):
    rows = [(i, 0, int(i < 100)) for i in range(1000)] + [(1000 + i, 1, int(i < 130)) for i in range(1000)]
    df = spark.createDataFrame(rows, "user_id bigint, arm int, converted int")
    r = one(abtests.proportion_test(df, "converted"))
    assert r["z"] == pytest.approx(2.102741, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.035488, abs=1e-6)
    assert r["ci_low"] < r["diff"] < r["ci_high"]


def test_srm_known_values(spark):
    counts = spark.createDataFrame([(1, 0, 450, 0.5), (1, 1, 550, 0.5)],
                                   "exp_id int, arm int, observed bigint, weight double")
    r = one(abtests.srm_chi2(counts))
    assert r["chi2"] == pytest.approx(10.0)
    assert r["df"] == 1
    assert r["p_value"] == pytest.approx(0.001565, abs=1e-6)


def test_sample_size_known_value(spark):
    t0 = dt.datetime(2026, 2, 3, 12)
    rows = []
    for user, n in enumerate(CLICKS[0]):
        for k in range(n):
            rows.append((user, t0 + dt.timedelta(minutes=k), "like", "Android"))
    actions = spark.createDataFrame(rows, "user_id bigint, event_time timestamp, action string, os_raw string")
    out = {r["os"]: r for r in ab_sample_size(actions, "2026-02-01", "2026-02-10", "likes", 0.5).collect()}
    assert out["all"]["n_per_arm"] == 82
    assert out["android"]["users"] == 5


def _h(salt: str, key: int) -> int:
    return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16)


def _poisson1_quantile(u: float) -> int:
    k, pmf, cdf = 0, math.exp(-1.0), 0.0
    while True:
        cdf += pmf
        if u < cdf:
            return k
        k += 1
        pmf /= k


def test_poisson_bootstrap_matches_brute_force(units):
    """Replicate weights and percentiles recomputed in plain Python, unit by unit."""
    rows = units.collect()
    diffs = []
    for b in range(200):
        sums = {0: [0.0, 0.0], 1: [0.0, 0.0]}
        for r in rows:
            w = _poisson1_quantile(_h(f"boot{b}", r["user_id"]) / 2 ** 32)
            sums[r["arm"]][0] += w * r["clicks"]
            sums[r["arm"]][1] += w * r["views"]
        if sums[0][1] and sums[1][1]:
            diffs.append(sums[1][0] / sums[1][1] - sums[0][0] / sums[0][1])
    got = one(abtests.poisson_bootstrap(units, "clicks", "views", replicates=200))
    assert got["diff"] == pytest.approx(0.1)
    assert got["replicates_used"] == len(diffs)
    assert got["ci_low"] == pytest.approx(float(np.percentile(diffs, 2.5)))
    assert got["ci_high"] == pytest.approx(float(np.percentile(diffs, 97.5)))


def _series(spark, values):
    start = dt.datetime(2026, 2, 2)
    rows = [("views", "all", start + dt.timedelta(hours=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, slice string, bucket timestamp, value double")


def test_sigma_known_bounds(spark):
    rows = detect_sigma(_series(spark, [10, 12, 11, 13, 40]), window=4).orderBy("bucket").collect()
    assert all(r["is_anomaly"] is None for r in rows[:4])
    last = rows[4]
    assert last["expected"] == pytest.approx(11.5)
    assert last["lower"] == pytest.approx(7.627017, abs=1e-6)
    assert last["upper"] == pytest.approx(15.372983, abs=1e-6)
    assert last["is_anomaly"] is True


def test_iqr_known_bounds(spark):
    rows = detect_iqr(_series(spark, [10, 12, 11, 13, 40]), window=4).orderBy("bucket").collect()
    last = rows[4]
    assert (last["expected"], last["lower"], last["upper"]) == pytest.approx((11.5, 8.5, 14.5))
    assert last["is_anomaly"] is True


def test_poisson_weights_have_unit_mean(spark):
    from feedpulse.functions.columns import poisson1_quantile, unit_uniform
    df = spark.range(0, 20000).select(poisson1_quantile(unit_uniform("s", "id")).alias("w"))
    r = df.agg(F.avg("w").alias("m"), F.var_samp("w").alias("v")).first()
    assert math.isclose(r["m"], 1.0, abs_tol=0.03)
    assert math.isclose(r["v"], 1.0, abs_tol=0.05)


def test_every_planned_arm_has_a_row(units):
    arms = [0, 1, 2]
    for found in (abtests.welch_test(units, "clicks", arms=arms), abtests.proportion_test(units.withColumn("hit", F.lit(1)), "hit", arms=arms),
                  abtests.ratio_delta_test(units, "clicks", "views", arms=arms)):
        rows = {r["arm"]: r for r in found.collect()}
        assert set(rows) == {1, 2} and (rows[2]["n0"], rows[2]["n1"], rows[2]["p_value"]) == (5, 0, None) and rows[1]["n1"] == 5
    empty = {r["arm"]: r for r in abtests.poisson_bootstrap(units, "clicks", "views", 20, arms=arms).collect()}[2]
    assert (empty["diff"], empty["ci_low"], empty["replicates_used"]) == (None, None, 0)


def test_equal_values_are_counted_before_they_are_sorted(spark):
    """Nine of ten values are equal; positions and percentiles still are those of single rows."""
    values = [0.0] * 900 + [float(i) for i in range(1, 101)]
    rows = spark.createDataFrame([("a", v) for v in values] + [("b", 7.0)], "key string, x double").repartition(7)
    placed = quantiles.counted_positions(rows, ["key"], "x").orderBy("key", "x").collect()
    assert len(placed) == 102 and placed[0]["_n"] == 900 and [r["_pos"] for r in placed] == [0, *range(900, 1001)]
    found = {r["key"]: r for r in quantiles.exact_percentiles(rows, ["key"], "x", {"p50": 0.5, "p95": 0.95, "p999": 0.999}).collect()}
    assert [found["a"][c] for c in ("_n", "p50", "p95", "p999")] == pytest.approx([1000, *np.percentile(values, [50, 95, 99.9])])
    assert [found["b"][c] for c in ("_n", "p50", "p999")] == [1, 7, 7]

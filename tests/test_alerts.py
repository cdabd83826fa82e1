"""The one-pass alert job agrees with scoring each rule on its own series."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_folders import data_dir
from feedpulse.operators.actions import clean_actions
from feedpulse.operators.calendar import resolve_range
from feedpulse.operators.detectors import detect_iqr, detect_seasonal, detect_sigma
from feedpulse.plans import anomaly
from feedpulse.sources.tables import Tables

DETECTORS = {"sigma": detect_sigma, "iqr": detect_iqr, "seasonal": detect_seasonal}


def test_alert_check_matches_rule_by_rule(spark):
    t = Tables(spark, data_dir("sf0.01"))
    start, end = resolve_range(t.feed_actions)
    actions = clean_actions(t.feed_actions)
    rules = t.alert_rules.collect()
    got = anomaly.alert_check(actions, t.message_actions, rules, start, end)
    expected = []
    for r in rules:
        if not r["enabled"]:
            continue
        series = anomaly.metric_series_grid(actions, t.message_actions, start, end, r["bucket_minutes"],
                                            r["slice_by"]).filter(F.col("metric") == r["metric"])
        scored = DETECTORS[r["detector"]](series, r["lookback"], r["k"]).filter("is_anomaly")
        expected += [(r["rule_id"], x["slice"], x["bucket"], x["lower"], x["upper"]) for x in scored.collect()]
    rows = [(x["rule_id"], x["slice_value"], x["bucket_start"], x["lower"], x["upper"]) for x in got.collect()]
    assert sorted(k[:3] for k in rows) == sorted(k[:3] for k in expected)
    want = {k[:3]: k[3:] for k in expected}
    for k in rows:
        assert k[3:] == pytest.approx(want[k[:3]], rel=1e-9, abs=1e-9)
    assert {x["rule_id"] for x in got.select("rule_id").distinct().collect()} <= {
        r["rule_id"] for r in rules if r["enabled"]}

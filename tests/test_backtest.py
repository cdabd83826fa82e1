"""The backtest of alert rules counts what the alert job would have flagged."""

from __future__ import annotations

import datetime as dt

import pytest

from feedpulse.operators.actions import clean_actions
from feedpulse.operators.calendar import resolve_range
from feedpulse.plans import anomaly, backtest
from feedpulse.sources.tables import Tables
from table_folders import data_dir


@pytest.mark.parametrize("factor,percent", [(1, 75), (2, 200)])
def test_counts_equal_the_alert_job_with_changed_rules(spark, factor, percent):
    t = Tables(spark, data_dir())
    start, end = resolve_range(t.feed_actions)
    rules = [r.asDict() for r in t.alert_rules.collect()]
    changed = [r | {"enabled": True, "lookback": r["lookback"] * factor, "k": r["k"] * percent / 100} for r in rules]
    alerts = anomaly.alert_check(clean_actions(t.feed_actions), t.message_actions, changed, start, end).collect()
    incidents = t.incidents.collect()
    expected = {}
    for r in rules:
        own = [i for i in incidents if (i["area"] == "feed") == (r["metric"] in anomaly.FEED_METRICS)]
        # Values on a bound, up to rounding, are no alerts here.
        hits = [a for a in alerts if a["rule_id"] == r["rule_id"]
                and (a["value"] < a["lower"] - 1e-9 or a["value"] > a["upper"] + 1e-9)]
        inside = [[i["incident_id"] for i in own if i["started_at"] < a["bucket_start"] + dt.timedelta(minutes=r["bucket_minutes"])
                   and (i["ended_at"] is None or i["ended_at"] > a["bucket_start"])] for a in hits]
        expected[r["rule_id"]] = (len(hits), sum(map(bool, inside)), len(own), len({i for ids in inside for i in ids}))
    found = backtest.alert_rule_backtest_job(spark, data_dir()).filter(f"lookback_factor = {factor} and k_percent = {percent}")
    assert {r["rule_id"]: (r["flagged"], r["in_incident"], r["incidents"], r["caught"]) for r in found.collect()} == expected

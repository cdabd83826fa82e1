"""Drift between deliveries against a plain computation, and with a changed client."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import drift
from feedpulse.sources.tables import Tables
from table_folders import data_dir


def plain(now: list, then: list, number: bool) -> tuple[float, float | None]:
    """(null_change, distance) of two lists of values."""
    nulls = now.count(None) / len(now) - then.count(None) / len(then)
    if not number:
        a, b = Counter(now), Counter(then)
        return nulls, sum(abs(a[v] / len(now) - b[v] / len(then)) for v in a | b) / 2
    x, y = (sorted(v for v in side if v is not None) for side in (now, then))
    return nulls, max(abs(bisect_right(x, v) / len(x) - bisect_right(y, v) / len(y)) for v in x + y) if x and y else None


def test_equals_a_plain_computation(spark):
    t = Tables(spark, data_dir())
    values = defaultdict(list)
    for name, table, sent, fields in (("feed_actions", t.feed_actions, "event_time", ["action", "os", "source", "app_version", "delay"]),
                                      ("message_actions", t.message_actions, "sent_at", ["msg_type", "os", "source", "body_len", "delay"])):
        for r in table.withColumn("delay", F.unix_micros("received_at") - F.unix_micros(sent)).withColumn("day", F.to_date("received_at")).collect():
            for field in fields:
                values[name, r["day"], field].append(r[field])
    expected = {}
    for (name, day, field), now in values.items():
        if then := values.get((name, day - dt.timedelta(days=1), field)):
            nulls, distance = plain(now, then, field in ("delay", "body_len"))
            far = distance is not None and distance > 0.1
            expected[name, day, field] = (pytest.approx(nulls, abs=1e-9), distance if distance is None else pytest.approx(distance, abs=1e-9), far or abs(nulls) > 0.1)
    rows = drift.delivery_drift_check_job(spark, data_dir()).collect()
    assert {(r["table_name"], r["day"], r["field"]): (r["null_change"], r["distance"], r["drifted"]) for r in rows} == expected


def test_a_release_that_loses_a_field(spark):
    t = Tables(spark, data_dir())
    day = F.to_date("received_at") >= F.lit(dt.date(2026, 2, 20))
    broken = t.feed_actions.withColumn("os", F.when(~day, F.col("os"))).repartition(5)
    found = drift.delivery_drift_check(broken, t.message_actions).where("table_name = 'feed_actions' and field = 'os' and abs(null_change) > 0.1").collect()
    assert [(r["day"], r["drifted"], r["null_change"] > 0.9) for r in found] == [(dt.date(2026, 2, 20), True, True)]


def test_the_result_for_numbers_comes_from_stored_rows(spark):
    messages = Tables(spark, data_dir()).message_actions
    values = drift.field_values(messages, "message_actions", {"body_len": F.col("body_len")}, "double")
    assert values.inputFiles()
    assert not drift.number_drift(values).inputFiles()

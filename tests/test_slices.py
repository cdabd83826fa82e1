"""Which slices a metric gets on the time grid, and what is counted in them."""

from __future__ import annotations

import datetime as dt
import random
import re

from feedpulse.plans import anomaly
from feedpulse.plans.anomaly import metric_series_grid

DAY = dt.date(2026, 2, 3)
DAY_START = dt.datetime(2026, 2, 3)
NOON = dt.datetime(2026, 2, 3, 12)


def test_metrics_have_the_slices_of_their_own_log(spark):
    actions = spark.createDataFrame([(1, "view", NOON, "iOS", "ads"), (2, "view", NOON, None, "ads")],
                                    "user_id long, action string, event_time timestamp, os_raw string, source string")
    messages = spark.createDataFrame([(1, 5, NOON, "Android", "ads"), (2, 5, NOON - dt.timedelta(days=9), "web", "ads")],
                                     "message_id long, sender_id long, sent_at timestamp, os string, source string")
    rows = metric_series_grid(actions, messages, DAY, DAY + dt.timedelta(days=1), 720, "os").collect()
    slices = {m: {r["slice"] for r in rows if r["metric"] == m} for m in ("views", "ctr", "messages")}
    assert slices == {"views": {"ios", "unknown"}, "ctr": {"ios", "unknown"}, "messages": {"android"}}
    assert len(rows) == 2 * (4 * 2 + 2)  # both halves of the day, also the empty one


def test_distinct_keys_are_counted_per_bucket_without_grouping_by_them(spark, monkeypatch):
    # Made-up rows: missing ids, equal times, and messages whose copies differ.
    rng = random.Random(4)
    when = lambda: NOON + dt.timedelta(minutes=5 * rng.randrange(60))
    actions = [(rng.choice([1, 2, 3, None]), rng.choice(["view", "like"]), when(), rng.choice(["iOS", " ios", "Android", None]),
                rng.choice(["ads", "organic"])) for _ in range(150)]
    messages = [(rng.randrange(40), rng.choice([1, 2, None]), when(), rng.choice(["iOS", "web"]), "ads") for _ in range(90)]
    configs = [(15, None), (40, "os"), (60, "os"), (60, "source")]

    expected = {}
    for cfg, (minutes, by) in enumerate(configs):
        for rows, first, second in ((actions, None, "feed_users"), (messages, "messages", "msg_users")):
            for a, b, at, os, source in rows:
                place = {None: "all", "os": (os or "unknown").strip().lower(), "source": source}[by]
                bucket = DAY_START + (at - DAY_START) // dt.timedelta(minutes=minutes) * dt.timedelta(minutes=minutes)
                for metric, key in ((first, a), (second, a if first is None else b)):
                    if metric and key is not None:
                        expected.setdefault((cfg, metric, place, bucket), set()).add(key)

    plans = []
    store = anomaly.materialize
    monkeypatch.setattr(anomaly, "materialize", lambda df, name: plans.append(df._jdf.queryExecution().toString()) or store(df, name))
    series = anomaly.series_for_configs(
        spark.createDataFrame(actions, "user_id long, action string, event_time timestamp, os_raw string, source string"),
        spark.createDataFrame(messages, "message_id long, sender_id long, sent_at timestamp, os string, source string"),
        DAY, DAY + dt.timedelta(days=1), configs)
    found = {(r["cfg"], r["metric"], r["slice"], r["bucket"]): r["value"] for r in series.collect()
             if r["metric"] in ("feed_users", "msg_users", "messages") and r["value"]}
    assert found == {k: len(v) for k, v in expected.items()}
    keys = {re.sub(r"#\d+L?", "", k) for k in re.findall(r"HashAggregate\(keys=\[(.*?)\]", plans[0])}
    assert keys == {"cfg, slice, bucket"}

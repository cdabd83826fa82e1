"""The action table of both clients."""

from __future__ import annotations

import datetime as dt
import json

from feedpulse.plans import clients
from feedpulse.sources.tables import SCHEMAS

AT = dt.datetime(2026, 2, 3, 12)


def test_first_arrival_stays_and_impossible_times_are_rejected(spark):
    """Made-up deliveries of the same actions by both clients."""
    later = AT + dt.timedelta(minutes=1)
    feed = [(1, 5, 1, "view", AT, later, "iOS", "ads", "1"), (2, 5, 1, "view", AT, AT, "iOS", "ads", "1")]
    line = lambda n, received, ts="2026-02-03T12:00:00.000Z": (n, received, "h", json.dumps(
        {"id": n, "uid": 7, "post": 1, "act": "LIKE", "ts": ts}))
    lines = [line(1, AT), line(2, AT), line(3, AT), line(4, AT, "2026-02-04T12:00:00.000Z"), line(5, AT, "2025-02-04T12:00:00.000Z")]
    users = [(7, AT, None, None, None, None, "iOS", "organic")]
    tables = (spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in
              (("feed_actions", feed), ("collector_lines", lines), ("app_users", users)))
    found = {r["action_id"]: r for r in clients.unify_feed_clients(*tables).collect()}
    assert {n: (r["client"], r["reason"]) for n, r in found.items()} == {
        1: ("web", None), 2: ("mobile", None), 3: ("web", None), 4: ("web", "event_after_arrival"), 5: ("web", "too_old")}
    assert (found[2]["source"], found[3]["source"], found[3]["action"]) == ("ads", "organic", "like")

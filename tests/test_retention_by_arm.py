"""Retention by experiment arm against an independent DuckDB count and the z formula."""

from __future__ import annotations

import math

import pytest

from table_folders import data_dir
from oracle import duck
from feedpulse.plans import experiments

COUNTS_SQL = """
WITH units AS (SELECT user_id, min(exp_group) AS arm, CAST(timezone('UTC', min(assigned_at)) AS DATE) AS a_day
               FROM exp_assignments WHERE exp_id = 102 GROUP BY user_id HAVING min(exp_group) = max(exp_group)),
act AS (SELECT DISTINCT user_id, day FROM (
          SELECT user_id, CAST(timezone('UTC', event_time) AS DATE) AS day FROM feed_actions
          WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND lower(trim(action)) IN ('view', 'like')
            AND event_time <= received_at AND event_time >= received_at - INTERVAL 7 DAY
          UNION ALL SELECT sender_id, CAST(timezone('UTC', sent_at) AS DATE) FROM message_actions))
SELECT arm, count(*) AS units,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM act WHERE act.user_id = u.user_id AND act.day = u.a_day + 1)) AS d1,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM act WHERE act.user_id = u.user_id AND act.day = u.a_day + 7)) AS d7
FROM units u WHERE a_day + 7 < DATE '2026-03-16' GROUP BY arm ORDER BY arm
"""


def test_retention_by_arm_matches_independent_counts(spark):
    base = data_dir("sf0.01")
    got = {r["arm"]: r for r in experiments.ab_retention_by_arm_job(spark, base, exp_id=102).collect()}
    want = duck(base).execute(COUNTS_SQL).fetchall()
    assert sorted(got) == [arm for arm, *_ in want]
    for arm, units, d1, d7 in want:
        assert (got[arm]["units"], got[arm]["d1"], got[arm]["d7"]) == (units, d1, d7)
    n0, c0 = got[0]["units"], got[0]["d7"]
    assert got[0]["d7_z"] is None
    for arm in (1, 2):
        n1, c1 = got[arm]["units"], got[arm]["d7"]
        p = (c0 + c1) / (n0 + n1)
        z = (c1 / n1 - c0 / n0) / math.sqrt(p * (1 - p) * (1 / n0 + 1 / n1))
        assert got[arm]["d7_z"] == pytest.approx(z)
        assert got[arm]["d7_p_value"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=1e-9)

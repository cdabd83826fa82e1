"""Frequent topic paths against listing every path of every visit."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from feedpulse.plans import paths
from oracle import check
from table_folders import data_dir

SCHEMA = "user_id long, topics array<string>"


@pytest.mark.parametrize("broadcast", [100_000, 0])
def test_same_as_listing_all_paths(spark, monkeypatch, broadcast):
    monkeypatch.setattr(paths, "BROADCAST_PATHS", broadcast)
    rng = random.Random(4)
    visits = [(i % 70, rng.choices(["a", "b", "c", "d", "rare"], [9, 5, 3, 2, 0.1], k=rng.randint(2, 9))) for i in range(200)]
    seen = defaultdict(list)
    for user, topics in visits:
        for path in {p for length in (2, 3, 4) for p in combinations(topics, length)}:
            seen[path].append(user)
    expected = {" > ".join(p): (len(p), len(users), len(set(users)), len(users) / 200) for p, users in seen.items() if 100 * len(users) >= 5 * 200}
    found = paths.frequent_paths(spark.createDataFrame(visits, SCHEMA), percent=5).collect()
    assert len(found) == len(expected) and {r["path"]: tuple(r)[1:] for r in found} == expected


def test_a_day_of_very_many_views(spark):
    found = paths.frequent_paths(spark.createDataFrame([(1, ["x"] * 100_000 + ["y"])], SCHEMA)).collect()
    assert {r["path"] for r in found} == {"x > x", "x > y", "x > x > x", "x > x > y", "x > x > x > x", "x > x > x > y"}


def test_no_visits(spark):
    assert paths.frequent_paths(spark.createDataFrame([], SCHEMA)).count() == 0


def test_same_as_duckdb(spark):
    assert check(paths.topic_paths_job(spark, data_dir()), paths.TOPIC_PATHS_SQL, data_dir()) > 0

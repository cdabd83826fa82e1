"""Groups of friends: the rules they promise, on the app's tables and on made-up friendships."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from feedpulse.plans import friends
from feedpulse.plans.experiments import ab_assign_job
from feedpulse.sources.tables import Tables
from table_folders import data_dir


def assert_rules(groups: dict[int, int], pairs: set[tuple[int, int]], max_size: int) -> None:
    members, near = defaultdict(set), defaultdict(set)
    for user, group in groups.items():
        members[group].add(user)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
        if groups[a] != groups[b]:
            assert len(members[groups[a]]) + len(members[groups[b]]) > max_size
    for group, users in members.items():
        assert group == min(users) and len(users) <= max_size
        reached, todo = {group}, [group]
        while todo:
            more = (near[todo.pop()] & users) - reached
            reached |= more
            todo += more
        assert reached == users


def test_rules_hold_for_circles_hubs_and_chains(spark):
    rng = random.Random(2)
    pairs = {(1, k) for k in range(2, 40)} | {(k, k + 1) for k in range(100, 150)} | {(a, b) for a in range(200, 206) for b in range(a + 1, 206)}
    pairs |= {tuple(sorted(rng.sample(range(300, 400), 2))) for _ in range(150)}
    rows = [(a, b, 1) for a, b in sorted(pairs)]
    find = lambda rows, size: {r["user_id"]: r["group_id"] for r in friends.friend_groups(spark.createDataFrame(rows, "a long, b long, messages long"), size).collect()}
    found = find(rows, 20)
    assert_rules(found, pairs, 20)
    assert {found[k] for k in range(200, 206)} == {200}
    rng.shuffle(rows)
    assert find(rows, 20) == found
    assert_rules(find(rows, 3), pairs, 3)
    assert find([], 20) == {}


def test_split_of_the_messenger_experiment(spark, scratch_dir):
    split = friends.ab_friend_group_split_job(spark, data_dir(), out=scratch_dir).collect()
    t = Tables(spark, data_dir())
    pairs = {(r["a"], r["b"]) for r in friends.friendships(t.app_users, t.message_actions.distinct()).collect()}
    groups = {r["user_id"]: r["group_id"] for r in split}
    assert len(split) == len(groups) == t.app_users.count() and pairs
    assert_rules(groups, pairs, 20)
    alone = {r["user_id"]: r["arm"] for r in ab_assign_job(spark, data_dir(), friends.MESSENGER_EXPERIMENT).collect()}
    assert all(r["arm"] == alone[r["group_id"]] for r in split)
    crossing, check = (spark.read.parquet(f"{scratch_dir}/{name}").first() for name in ("crossing", "aa_check"))
    by_user = friends.crossing_share(spark.createDataFrame(list(alone.items()), "user_id long, arm int"), friends.friendships(t.app_users, t.message_actions.distinct())).first()
    assert crossing["friend_messages"] > 0 and crossing["crossing_share"] < by_user["crossing_share"]
    assert check["splits"] == 200 and check["rejected_share"] == pytest.approx(0.05, abs=0.05)

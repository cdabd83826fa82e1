"""Exact top-k search against scoring every pair."""

from __future__ import annotations

import numpy as np

from feedpulse.llm import topk


def brute_force(rows, k, every):
    found = []
    for query_id, query in sorted({(i, tuple(w)) for i, w in rows if i % every == 0}):
        scores = sorted((-int(np.dot(query, w)), i) for i, w in rows if i != query_id)[:k]
        found += [(query_id, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    return found


def test_same_as_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 40)
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-90, 90, 24).tolist()) for i in range(1500)]
    rows += [(i, [1] * 24) for i in range(1500, 1600)] + rows[7:9]  # ties and repeated rows
    table = spark.createDataFrame(rows, "vec_id long, weights array<long>").repartition(3)
    found = topk.top_k(table, table.where("vec_id % 20 = 0"), 5)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 5, 20)


def test_blocks_are_searched_before_the_result_is_read(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 10)
    table = spark.createDataFrame([(i, [i, 1]) for i in range(40)], "vec_id long, weights array<long>")
    found = topk.top_k(table, table, 2)
    assert "MapInArrow" not in found._jdf.queryExecution().toString() and found.count() == 80


def test_odd_vectors_take_no_part(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5]), (1, [0.5, -0.1]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (None, [1.0, 1.0]), (50, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert [tuple(r) for r in topk.nearest_vectors(spark, str(tmp_path)).collect()] == [(0, 1, 1, 256 * 128 - 128 * 26)]


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, weights array<long>")
    assert topk.top_k(table, table, 5).count() == 0

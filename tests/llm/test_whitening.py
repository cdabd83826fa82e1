"""Whitened embeddings against numpy on the whole matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from feedpulse.llm import whitening


def write(spark, rows, folder):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").write.parquet(f"{folder}/embeddings.parquet")


def test_equals_numpy(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    monkeypatch.setattr(whitening, "TASK_BLOCKS", 2)
    rng = np.random.default_rng(1)
    mixed = rng.normal(0, 1, (203, 6)) @ rng.normal(0, 2, (6, 6)) + 5
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(mixed)]
    rows += [rows[3], rows[3], (500, None, "x"), (501, [1.0, None], "x"), (502, [math.nan] * 6, "x"), (503, [-math.inf] * 6, "x")]
    write(spark, rows, scratch_dir)
    found = whitening.whitened_vectors(spark, scratch_dir, components=4).collect()

    x = np.floor(np.array([v for _, v, _ in rows[:205]], np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - total / n) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert len(found) == n * 4 and {r["n"] for r in found} == {n}
    assert {(r["vec_id"], r["deviation"]) for r in found} == {(i, int(((n * v - total) ** 2).sum())) for (i, *_), v in zip(rows, x)}
    for component in range(4):
        got = {r["vec_id"]: r["whitened"] for r in found if r["component"] == component + 1}
        sign = math.copysign(1, got[0] * expected[0, component])
        assert [got[i] * sign for i in range(203)] == pytest.approx(expected[:203, component].tolist(), abs=1e-8)
        shares = sorted(r["explained"] for r in found if r["component"] == component + 1)
        assert [shares[0], shares[-1]] == pytest.approx([variances[::-1][component] / variances.sum()] * 2, rel=1e-9)
    assert max(r["identity_error"] for r in found) < 1e-9


def test_little_variance_and_odd_lengths(spark, scratch_dir):
    write(spark, [(1, [1.0, 2.0, 3.0], None), (2, [1.0], None), (3, [], None)], scratch_dir)
    found = whitening.whitened_vectors(spark, scratch_dir).orderBy("vec_id", "component").collect()
    assert [(r["vec_id"], r["component"], r["whitened"] is None) for r in found] == [(i, c, c == 3) for i in (1, 2, 3) for c in (1, 2, 3)]
    assert found[0]["identity_error"] < 1e-9


def test_one_and_no_vector(spark, scratch_dir):
    write(spark, [(7, [0.5, 3e38], None)], f"{scratch_dir}/one")
    write(spark, [(7, None, None)], f"{scratch_dir}/none")
    assert [r["whitened"] for r in whitening.whitened_vectors(spark, f"{scratch_dir}/one").collect()] == [None, None]
    assert whitening.whitened_vectors(spark, f"{scratch_dir}/none").collect() == []

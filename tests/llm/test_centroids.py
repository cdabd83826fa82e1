"""k-means with Shallot search against comparing every vector with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from feedpulse.llm import centroids


def plain_k_means(points: np.ndarray, starts: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All distances, every time. Python's argmin takes the first of equal ones."""
    at = starts.copy()
    for number in range(rounds + 1):
        far = ((points[:, None, :] - at[None]) ** 2).sum(axis=2)
        cluster = far.argmin(axis=1)
        if number < rounds:
            for k in range(len(at)):
                if (cluster == k).any():
                    at[k] = points[cluster == k].sum(axis=0) // (cluster == k).sum()
    return cluster, far.min(axis=1), at


def test_search_equals_all_distances():
    rng = np.random.default_rng(5)
    for count, spread in ((1, 5), (2, 3), (7, 2), (30, 40)):
        points = rng.integers(-spread, spread + 1, (400, 3))  # many ties and equal points
        starts = points[:count].copy()
        state = (np.zeros(400, np.int32), np.full(400, min(1, count - 1), np.int32), np.full(400, np.inf), np.zeros(400))
        now = centroids.arrange(starts)
        for _ in range(6):
            state = centroids.reassign(points, now, *state)
            far = ((points[:, None, :] - now.at[None]) ** 2).sum(axis=2)
            assert (state[0] == far.argmin(axis=1)).all()
            assert (state[3] <= np.sqrt(np.where(np.arange(count) == state[0][:, None], np.inf, far).min(axis=1)) + 1e-6).all()
            moved = now.at + rng.integers(-1, 2, now.at.shape)
            now = centroids.arrange(moved, now.at)


def test_clusters_of_a_table(spark, scratch_dir):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in rng.normal(i % 5, 0.3, 4)]) for i in range(300)]
    rows += [rows[7], rows[7], (900, None), (901, [1.0, None, 0.0, 0.0]), (902, [math.nan] * 4), (903, [math.inf, 0.0, 0.0, 0.0]),
             (904, [0.5]), (905, [])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = centroids.cluster_vectors(spark, scratch_dir, clusters=8, rounds=3, size=4).collect()
    kept = [(i, np.floor(np.array(v, np.float32).astype(float) * 256).astype(np.int64)) for i, v in rows[:302]]
    drawn = sorted(kept, key=lambda row: hashlib.sha256(f"2:{row[0]}".encode()).hexdigest())[:8]
    cluster, far, at = plain_k_means(np.stack([v for _, v in kept]), np.stack([v for _, v in drawn]), 3)
    expected = sorted((i, int(c), int(d), int(far[cluster == c].sum()), int(far.sum()),
                       hashlib.sha256(",".join(map(str, at[c])).encode()).hexdigest()) for (i, _), c, d in zip(kept, cluster, far))
    assert sorted(map(tuple, found)) == expected


def test_few_and_no_vectors(spark, scratch_dir):
    schema = "vec_id long, embedding array<double>, cluster string"  # the last has a name of the result
    spark.createDataFrame([(1, [1e300, -1e300], "x"), (2, [0.0, 0.0], "y")], schema).write.parquet(f"{scratch_dir}/two/embeddings.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/none/embeddings.parquet")
    two = centroids.cluster_vectors(spark, f"{scratch_dir}/two", size=2).collect()
    assert sorted((r["vec_id"], r["distance"]) for r in two) == [(1, 0), (2, 0)]
    assert centroids.cluster_vectors(spark, f"{scratch_dir}/none", size=2).collect() == []

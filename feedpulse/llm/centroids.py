"""Exact k-means over any number of vectors, with Shallot search for the nearest centroid.

Every vector carries four values from pass to pass: its centroid, the second-nearest one, an
upper bound of the distance to the first and a lower bound of the distance to all others.
Centroids that moved widen the bounds; while they do not meet, nothing is computed. Otherwise
the closer of the two remembered centroids becomes the centre of a ball. Its neighbours are
visited in order of their distance to it, and the ball shrinks with every closer one, so most
centroids are never looked at. Distances of those visited are compared as whole numbers:
rounding never decides, and ties go to the smaller number.

Each pass is one scan of the vectors, stored for the next one; only one row per centroid
reaches the caller. Centroids are the means of their vectors, rounded down; a centroid without
vectors stays where it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.tables import corpus_table
from feedpulse.llm.vectors import all_finite, in_steps
from feedpulse.session import work_dir

_STATE = "vec_id long, point array<long>, cluster int, second int, upper double, lower double"


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Row by row, in whole numbers."""
    gaps = points - centres
    return np.einsum("ij,ij->i", gaps, gaps)


@dataclass(frozen=True)
class Centroids:
    """Centroids of a pass, each one's neighbours by distance, and how far each has moved since the last pass."""

    at: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray
    moved: np.ndarray


def arrange(at: np.ndarray, before: np.ndarray | None = None) -> Centroids:
    """Sort the neighbours of every centroid; each begins its own list."""
    apart = np.stack([np.sqrt(squared_distances(at, centre[None, :])) for centre in at])
    np.fill_diagonal(apart, -1.0)
    order = np.argsort(apart, axis=1, kind="stable")
    moved = np.zeros(len(at)) if before is None else np.sqrt(squared_distances(at, before))
    return Centroids(at, order, np.take_along_axis(apart, order, axis=1), moved)


def _meets(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Whether the bounds leave room for another nearest centroid; rounding errors count as room."""
    return upper + 1e-6 + upper * 1e-9 >= lower


def two_nearest(points: np.ndarray, centroids: Centroids, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nearest and second-nearest centroid of every point, and their squared distances.

    ``first`` and ``second`` are the remembered ones; the search starts from the closer.
    """
    a, b = squared_distances(points, centroids.at[first]), squared_distances(points, centroids.at[second])
    swap = (b < a) | ((b == a) & (second < first))
    best, best_far = np.where(swap, second, first), np.where(swap, b, a)
    other, other_far = np.where(swap, first, second), np.where(swap, a, b)
    start, reach = best.copy(), np.sqrt(best_far)
    searching = np.arange(len(points))
    for place in range(1, len(centroids.at)):
        # Whatever is as close as the second-nearest lies within this distance of the start.
        ball = reach[searching] + np.sqrt(other_far[searching])
        searching = searching[_meets(ball, centroids.gaps[start[searching], place])]
        if not len(searching):
            break
        found = centroids.neighbours[start[searching], place]
        far = squared_distances(points[searching], centroids.at[found])
        before = lambda near, number: (far < near) | ((far == near) & (found < number))
        second_now = before(other_far[searching], other[searching]) & (found != best[searching])
        first_now = second_now & before(best_far[searching], best[searching])
        moved, only = searching[first_now], searching[second_now & ~first_now]
        other[moved], other_far[moved] = best[moved], best_far[moved]
        best[moved], best_far[moved] = found[first_now], far[first_now]
        other[only], other_far[only] = found[second_now & ~first_now], far[second_now & ~first_now]
    return best, other, best_far, other_far


def reassign(points: np.ndarray, centroids: Centroids, cluster: np.ndarray, second: np.ndarray, upper: np.ndarray,
             lower: np.ndarray) -> tuple[np.ndarray, ...]:
    """The state of all points after the centroids moved; cluster is exactly the nearest centroid."""
    cluster, second = cluster.copy(), second.copy()
    upper, lower = upper + centroids.moved[cluster], lower - centroids.moved.max()
    alone = centroids.gaps[cluster, 1] / 2 if len(centroids.at) > 1 else np.full(len(points), np.inf)
    unsure = np.flatnonzero(_meets(upper, np.maximum(lower, alone)))
    upper[unsure] = np.sqrt(squared_distances(points[unsure], centroids.at[cluster[unsure]]))
    unsure = unsure[_meets(upper[unsure], np.maximum(lower, alone)[unsure])]
    if len(unsure):
        cluster[unsure], second[unsure], near, next_near = two_nearest(points[unsure], centroids, cluster[unsure], second[unsure])
        upper[unsure], lower[unsure] = np.sqrt(near), np.sqrt(next_near)
    return cluster, second, upper, lower


def _one_pass(centroids: Centroids, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points = batch["point"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            state = reassign(points, centroids, *(batch[name].to_numpy() for name in ("cluster", "second", "upper", "lower")))
            if last:
                far = squared_distances(points, centroids.at[state[0]])
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(state[0]), pa.array(far)], ["vec_id", "cluster", "distance"])
            else:
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["point"], *map(pa.array, state)], batch.schema.names)

    return run


def k_means(vectors: DataFrame, starts: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (vec_id, point: equally many whole numbers each) around ``starts``.

    Each round assigns all vectors and moves the centroids; then all are assigned once more.
    Returns vec_id, cluster, distance (squared), and the final centroids.
    """
    spark, path = vectors.sparkSession, work_dir(vectors.sparkSession, "clusters")
    state = vectors.select("vec_id", "point", F.lit(0).alias("cluster"), F.lit(min(1, len(starts) - 1)).alias("second"),
                           F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    centroids = arrange(starts)
    for number in range(rounds):
        state.mapInArrow(_one_pass(centroids, last=False), _STATE).write.parquet(f"{path}/{number}")
        state = spark.read.schema(_STATE).parquet(f"{path}/{number}")
        sums = state.groupBy("cluster").agg(F.count("*"), *(F.sum(F.col("point")[i]) for i in range(starts.shape[1])))
        moved = centroids.at.copy()
        for cluster, count, *total in sums.collect():  # a row per centroid
            moved[cluster] = [part // count for part in total]
        centroids = arrange(moved, centroids.at)
    state.mapInArrow(_one_pass(centroids, last=True), "vec_id long, cluster int, distance long").write.parquet(f"{path}/last")
    return spark.read.parquet(f"{path}/last"), centroids.at


def cluster_vectors(spark: SparkSession, folder: str, clusters: int = 40, rounds: int = 5, size: int = 64) -> DataFrame:
    """Every vector's cluster and squared distance, with the inertia and a digest of the centroid.

    Components are counted in steps of 1/256. Vectors of another length than ``size``, null ones and
    those with null or non-finite components take no part; repeated rows count each. The first
    centroids are the vectors whose ids have the smallest digests; with fewer vectors than ``clusters``,
    all of them. An inertia too large for 64 bits is null.
    """
    kept = all_finite("embedding") & (F.size("embedding") == size)
    vectors = corpus_table(spark, folder, "embeddings").where(kept).select("vec_id", in_steps("embedding", 256).alias("point"))
    drawn = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    starts = [row["point"] for row in vectors.orderBy(drawn.asc_nulls_last(), "point").limit(clusters).collect()]
    about_clusters = "cluster_inertia long, inertia long, centroid_sha256 string"
    if not starts:
        return spark.createDataFrame([], f"vec_id long, cluster int, distance long, {about_clusters}")
    found, centroids = k_means(vectors, np.array(starts, np.int64), rounds)
    inertia = {row["cluster"]: int(row["sum"]) for row in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}  # a row per centroid
    fits = lambda number: number if number < 2 ** 63 else None
    digest = lambda centre: hashlib.sha256(",".join(map(str, centre.tolist())).encode()).hexdigest()
    about = [(cluster, fits(own), fits(sum(inertia.values())), digest(centroids[cluster])) for cluster, own in inertia.items()]
    return found.join(F.broadcast(spark.createDataFrame(about, f"cluster int, {about_clusters}")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

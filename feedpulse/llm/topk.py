"""Exact top-k search by inner product with MaxScore over shards of term postings.

Every dimension of a vector is a term; its postings are the weights of all vectors in a
shard. For a query, terms are ordered by how far their part of a score can vary. The k-th
best score of the shard's first vectors is the least that a result needs. Postings are
traversed for the whole shard until the bounds of the remaining terms rule out half of the
vectors; from then on terms are probed only for vectors that are still competitive. Vectors
are dense, so no term can be left out beforehand. The best k of each shard are merged per query.

Vectors that are null or have null or non-finite components neither ask nor answer; so do
vectors without an id. Repeated rows are candidates each, but ask once; rows with the
query's own id are never its candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.tables import corpus_table
from feedpulse.session import materialize

#: Queries sent along with one pass over the vectors; more queries take more passes.
QUERY_BLOCK = 20_000

#: Vectors per shard, at most.
SHARD_ROWS = 50_000

#: Vectors whose scores are computed in full to get a first k-th best score.
_FIRST = 512


def max_score(query: np.ndarray, postings: np.ndarray, bounds: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of every vector that can be among the best k for ``query``.

    ``postings`` has a row per term; ``bounds`` the lowest and highest weight of each term.
    """
    most = np.maximum(query * bounds[0], query * bounds[1])
    order = np.argsort(-np.abs(query) * (bounds[1] - bounds[0]), kind="stable")
    rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)  # most that the terms from here on can add
    first = query @ postings[:, :_FIRST]
    first = first[allowed[:_FIRST]]
    least = np.partition(first, -k)[-k] if len(first) >= k else -np.inf
    scores, alive, at = np.zeros(postings.shape[1]), None, 0
    while at < len(order):
        step = order[at:at + 8]
        if alive is None:  # essential terms: all postings
            scores += query[step] @ postings[step]
        else:
            scores = scores + query[step] @ postings[np.ix_(step, alive)]
        at += len(step)
        keep = scores + rest[min(at, len(order))] >= least
        if alive is None:
            keep &= allowed
            if keep.mean() < 0.5 or at >= len(order):
                alive, scores = np.flatnonzero(keep), scores[keep]
        else:
            alive, scores = alive[keep], scores[keep]
    return (np.arange(len(scores)), scores) if alive is None else (alive, scores)


def best_in_shard(ids: np.ndarray, weights: np.ndarray, queries: list[tuple[int, np.ndarray]], k: int) -> dict[str, list[int]]:
    """The best ``k`` candidates of one shard for every query; ties go to the smaller id."""
    postings = np.ascontiguousarray(weights.T, np.float64)
    bounds = np.stack([postings.min(axis=1), postings.max(axis=1)])
    found: dict[str, list[int]] = {"query_id": [], "vec_id": [], "score": []}
    for query_id, query in queries:
        at, scores = max_score(query, postings, bounds, ids != query_id, k)
        best = np.lexsort([ids[at], -scores])[:k]
        found["query_id"] += [query_id] * len(best)
        found["vec_id"] += ids[at[best]].tolist()
        found["score"] += scores[best].astype(np.int64).tolist()
    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products per query: query_id, rank, vec_id, score.

    Both inputs have ``vec_id`` and ``weights`` (equally many whole numbers per row, of less
    than 2**20 each, so sums are exact).
    """
    asked = queries.distinct()
    blocks = 1 + asked.count() // QUERY_BLOCK
    parts = []
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for block in range(blocks):  # each is searched and stored before the next is collected, so the driver holds one
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        asks = [(row["vec_id"], np.array(row["weights"], np.float64)) for row in rows]
        found = vectors.select("vec_id", "weights").mapInArrow(_searcher(asks, k), "query_id long, vec_id long, score long")
        parts.append(materialize(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), "best"))
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.union(part)
    return merged.select("query_id", "rank", "vec_id", "score")


def _searcher(queries: list[tuple[int, np.ndarray]], k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            flat = table["weights"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            ids = table["vec_id"].to_numpy()
            return pa.RecordBatch.from_pydict(best_in_shard(ids, flat.reshape(len(ids), -1), queries, k))

        for batch in batches:
            if len(batch) and queries:
                held.append(batch)
            if sum(map(len, held)) >= SHARD_ROWS:
                yield flush()
        if held:
            yield flush()

    return search


def nearest_vectors(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """For each vector whose id is divisible by ``every``, its ``k`` best partners among all others."""
    table = corpus_table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table.where(F.col("vec_id").isNotNull() & finite).select("vec_id", weights.alias("weights"))
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)

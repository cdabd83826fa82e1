"""State that a micro-batch job keeps from batch to batch.

Two places take turns: batch n reads what batch n - 1 wrote and writes over what batch n - 2
left. A batch that is repeated after a stop so finds the same state again, and no more than two
versions are ever stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.sources.store import read_partitions


def state_before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """What the batch before ``batch_id`` stored; nothing before the first."""
    return read_partitions(spark, f"{path}/{(batch_id + 1) % 2}", f"{schema}, batch long").where(F.col("batch") == batch_id - 1).drop("batch")


def store_state(state: DataFrame, path: str, batch_id: int) -> None:
    state.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{path}/{batch_id % 2}")


def newest_state(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the last complete batch stored."""
    both = read_partitions(spark, f"{path}/0", f"{schema}, batch long").unionByName(read_partitions(spark, f"{path}/1", f"{schema}, batch long"))
    return both.where(F.col("batch") == both.agg(F.max("batch")).scalar()).drop("batch")


def run_batches(stream: DataFrame, checkpoint: str, merge: Callable[[DataFrame, int], None]) -> None:
    """Pass everything that has arrived to ``merge``, batch by batch, and stop."""
    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()

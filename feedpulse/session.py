"""Session settings that every job relies on.

Jobs receive a SparkSession from the caller. ``prepare`` pins the session to UTC
(all day and hour boundaries are UTC) and makes sure adaptive execution, with its
runtime skew-join splitting and partition coalescing, is on. It never lowers
settings the cluster has chosen.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

#: Bytes that a task reads, and partitions of a shuffle before small ones are joined.
_TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on and return the session."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def small_tasks(spark: SparkSession) -> SparkSession:
    """Bound the memory of a task that sorts or groups log rows, and return the session.

    Stored log rows take a twentieth of their size in memory or less, so with Spark's own
    sizes a task would hold gigabytes. What the session sets itself is kept.
    """
    for key, value in _TASK_SIZES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A fresh folder for a job's own tables and streaming checkpoints.

    It lies below ``base`` when given, else below the shared checkpoint folder of
    the cluster (or, when none is set, the SQL warehouse folder), so every
    executor sees it. A machine-local temporary folder is never used.
    """
    root = base or checkpoint_dir(spark)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise ValueError(
            "no output folder: pass one or set spark.checkpoint.dir to a shared folder")
    return os.path.join(root.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once and continue from the stored result.

    Used where a plan reads the same intermediate several times and every read
    must see identical rows (positions from a global sort, say). The result is a
    reliable checkpoint in the cluster's checkpoint folder, or, when none is
    configured, a Parquet table in a fresh work folder; never a machine-local copy.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

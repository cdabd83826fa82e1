"""Day-partitioned Parquet tables: repeatable loads and read-back counts.

Loads use Spark's dynamic partition overwrite: only the day partitions present
in the written DataFrame are replaced, every other day is left as it was, and
the new files become visible only when the write job commits, so a failed run
leaves no partial day behind.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_partitions(df: DataFrame, path: str, partition: str | list[str] = "day") -> None:
    """Replace the partitions of ``path`` present in ``df`` and keep all others."""
    cols = [partition] if isinstance(partition, str) else list(partition)
    # Rebalancing on the partition columns lets each task write few partitions
    # (no tasks x days small files) while adaptive execution splits large days.
    (df.hint("rebalance", *cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def replace_days(df: DataFrame, path: str, start: dt.date, end: dt.date, partition: str = "day") -> None:
    """Make ``df`` the content of the partitions of [start, end): days without rows become empty.

    Stored files that the write left in place belong to days for which ``df`` has no rows.
    """
    spark = df.sparkSession

    def files() -> set[str]:
        return set(read_partitions(spark, path, df.schema).inputFiles())

    before = files()
    write_partitions(df, path, partition)
    left = {m[1] for f in before & files() if (m := re.search(rf"/{partition}=(\d{{4}}-\d\d-\d\d)/", f))}
    nothing = spark.createDataFrame([], T.StructType([f for f in df.schema if f.name != partition])).coalesce(1)
    for day in sorted(left):
        if start <= dt.date.fromisoformat(day) < end:
            nothing.write.mode("overwrite").parquet(f"{path}/{partition}={day}")


def read_partitions(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a partitioned table back; an absent table reads as empty."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except Exception as err:  # an absent path is an empty table
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            if schema is None:
                raise
            return spark.createDataFrame([], schema)
        raise


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the newest version of the table at ``path`` and return it from there.

    A version counts once its number is listed, which is the last step. A run that stops
    before leaves the table as it was. Earlier versions stay until their owner drops them.
    """
    spark = df.sparkSession
    last = read_partitions(spark, f"{path}/versions", "version bigint").agg(F.max("version")).first()[0]
    version = 0 if last is None else last + 1
    df.write.mode("overwrite").parquet(f"{path}/data/version={version}")
    spark.range(version, version + 1).toDF("version").coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return read_version(spark, path)


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table that ``write_version`` wrote."""
    last = spark.read.schema("version bigint").parquet(f"{path}/versions").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{path}/data/version={last}")


def partition_counts(spark: SparkSession, path: str, days: DataFrame, partition: str = "day",
                     schema: T.StructType | None = None) -> DataFrame:
    """Rows per partition of ``path`` for the partitions listed in ``days``, read back from storage."""
    stored = read_partitions(spark, path, schema)
    return (stored.join(days.select(partition).distinct(), partition, "left_semi")
            .groupBy(partition).agg(F.count(F.lit(1)).alias("rows")))


def write_small(spark: SparkSession, rows: list[tuple], schema: str, path: str) -> None:
    """Write a small bookkeeping table (run markers, cutoffs), replacing it."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def read_small(spark: SparkSession, path: str, schema: str) -> list:
    try:
        return spark.read.schema(schema).parquet(path).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise

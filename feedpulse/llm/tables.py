"""Reading corpus tables and bounding what a Python worker holds at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.session import prepare

#: Rows per Arrow batch. Texts vary from a word to megabytes, so batches stay short.
BATCH_ROWS = 256


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the corpus folder, in a session set for long texts."""
    short_batches(prepare(spark))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def short_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of at most BATCH_ROWS rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))

"""Range-partitioning a corpus into shards of nearly equal size with sampled splitters.

Every record gets a 64-bit key: a hash of its text, then a hash of its id. A sample weighted by
size gives the splitters of many small ranges; the ranges are measured exactly, those that
came out too full are subdivided, and whole ranges are dealt to the shards, largest first,
each to the lightest shard. Splitters lie between texts, so equal texts share a shard. Only
copies of one text that fill half a shard are cut between them.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.tables import corpus_table

#: Ranges per shard that the sampled splitters aim at; shard sizes differ by less than one range.
RANGES_PER_SHARD = 64

#: Copies of one text stay together up to this many times the mean range.
WHOLE_TEXT = RANGES_PER_SHARD // 2

#: Expected sample rows per range.
_SAMPLES = 16


def range_key(text: Column, record_id: Column) -> Column:
    """Equal texts share the upper 32 bits, the id decides the lower ones."""
    low = F.xxhash64(record_id, F.lit("id")).bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftleft(F.xxhash64(text), 32).bitwiseOR(low)


def text_border(key: np.ndarray) -> np.ndarray:
    """The smallest key that the text of ``key`` can have."""
    return key >> 32 << 32


def range_of(key: Column, splitters: np.ndarray) -> Column:
    """Number of the range a key falls into: how many splitters are not above it."""

    def search(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, keys.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    return F.arrow_udf(search, "int")(key)


def sampled_splitters(records: DataFrame, ranges: int) -> np.ndarray:
    """Quantiles of the key, weighted by size, from a sample drawn in proportion to size.

    ``records`` has key and size. About ``ranges`` * 16 rows reach the caller, whatever the input's size.
    """
    total = records.agg(F.sum("size")).first()[0] or 0
    step = max(1.0, total / (ranges * _SAMPLES))
    chance = F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    drawn = records.where(chance < F.col("size") / step).select("key", F.greatest("size", F.lit(step)).alias("weight")).toPandas()
    order = np.argsort(drawn["key"].to_numpy(), kind="stable")
    keys, weights = drawn["key"].to_numpy()[order], drawn["weight"].to_numpy()[order]
    if not len(keys):
        return np.empty(0, np.int64)
    quantiles = np.floor(np.cumsum(weights) / weights.sum() * ranges)
    return np.unique(text_border(keys[np.flatnonzero(np.diff(quantiles, prepend=0) > 0)]))


def cuts_within(low: int, high: int, pieces: int) -> np.ndarray:
    """Splitters for a range with keys from ``low`` to ``high``: between texts, or between the copies of its only text."""
    even = np.array([low + 1 + (high - low - 1) * i // pieces for i in range(pieces + 1)], np.int64)
    if low >> 32 == high >> 32:
        return even
    return np.unique(np.append(text_border(even[1:]), [text_border(np.int64(low)) + (1 << 32), text_border(np.int64(high))]))


def measured_ranges(records: DataFrame, ranges: int, rounds: int = 6) -> tuple[np.ndarray, DataFrame]:
    """Splitters whose ranges hold at most twice the mean size, and the exact size of each range.

    Overfull ranges are cut into stretches of the key and measured again. A range with a single text may
    be WHOLE_TEXT times as large; one that holds one record, or repeats of one, cannot be cut and stays.
    """
    splitters = sampled_splitters(records, ranges)
    while True:
        sizes = (records.groupBy(range_of(F.col("key"), splitters).alias("range"))
                 .agg(F.sum("size").alias("size"), F.count("*").alias("rows"), F.min("key").alias("low"), F.max("key").alias("high"))
                 .toPandas().sort_values("range"))
        mean, one_text = sizes["size"].sum() / ranges, sizes["low"] // 2 ** 32 == sizes["high"] // 2 ** 32
        wide = sizes[(sizes["size"] > np.where(one_text, WHOLE_TEXT, 2) * mean) & (sizes["low"] < sizes["high"])]
        if not len(wide) or not rounds:
            return splitters, sizes
        rounds -= 1
        splitters = np.unique(np.concatenate([splitters, *(
            cuts_within(low, high, int(np.ceil(2 * size / mean))) for low, high, size in zip(wide["low"].tolist(), wide["high"].tolist(), wide["size"], strict=True))]))


def assign_shards(records: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within a shard) to records with key and size.

    The added working columns are named key, size and range; an empty input stays empty.
    """
    splitters, sizes = measured_ranges(records, shards * RANGES_PER_SHARD)
    loads = [(0, 0, shard) for shard in range(shards)]  # bytes, rows, shard
    placed = []
    for part in sizes.sort_values(["size", "range"], ascending=[False, True]).itertuples():
        load, rows, shard = heapq.heappop(loads)
        placed.append((int(part.range), shard, rows))
        heapq.heappush(loads, (load + int(part.size), rows + int(part.rows), shard))
    places = records.sparkSession.createDataFrame(placed, "range int, shard int, before long")  # a row per range
    within = Window.partitionBy("range").orderBy("key", *[c for c in records.columns if c != "key"])
    return (records.withColumn("range", range_of(F.col("key"), splitters))
            .withColumn("place", F.row_number().over(within))
            .join(F.broadcast(places), "range")
            .withColumn("slot", F.col("before") + F.col("place") - 1).drop("before", "place"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document with its size, text checksum, shard and slot; shards hold nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    records = corpus_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), range_key(F.col("text"), F.col("doc_id")).alias("key"))
    return assign_shards(records, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

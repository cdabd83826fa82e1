"""Exact positions and percentiles that never hold a whole group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one buffer, which
breaks when one group (one day, one os) holds a large part of the data. Here equal
values are counted first, before anything is sorted: a value that most rows share,
like the zero likes of most users, is a single row. The distinct values are then
sorted globally with a range partitioning, and running counts inside each partition
plus the total of the partitions before it give every value its position. The rows are
stored after sorting: a second sort may cut the data elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def running_totals(df: DataFrame, order: list[str], columns: list[str]) -> DataFrame:
    """Add ``<column>_before`` for each column: its sum over all rows that come earlier in the order."""
    stored = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "positions")
    parts = stored.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
    before = lambda name, w: F.coalesce(F.sum(name).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = parts.groupBy("_part").agg(*(F.sum(c).alias(c) for c in columns))  # a row per partition
    offsets = sizes.select("_part", *(before(c, Window.orderBy("_part")).alias(f"_{c}_offset") for c in columns))
    inside = parts.withColumns({f"_{c}_inside": before(c, Window.partitionBy("_part").orderBy("_mid")) for c in columns})
    return inside.join(F.broadcast(offsets), "_part").select(
        *df.columns, *((F.col(f"_{c}_offset") + F.col(f"_{c}_inside")).alias(f"{c}_before") for c in columns))


def counted_positions(df: DataFrame, keys: list[str], value: str, extra: tuple = ()) -> DataFrame:
    """One row per distinct value of each group: (keys, value, _n, _pos) and the aggregates ``extra``.

    ``_n`` is how many rows have the value, ``_pos`` how many rows of all groups come before them
    in the order of keys and values.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"), *extra)
    return running_totals(counts, [*keys, value], ["_n"]).withColumnRenamed("_n_before", "_pos")


def exact_percentiles(df: DataFrame, keys: list[str], value: str,
                      probs: dict[str, float], extra: tuple = ()) -> DataFrame:
    """Per group: ``_n``, for each name in ``probs`` the percentile with linear
    interpolation between order statistics (as numpy's default), and the
    aggregate columns ``extra`` over its distinct values with their counts ``_n``."""
    placed = counted_positions(df, keys, value)
    groups = placed.groupBy(*keys).agg(F.min("_pos").alias("_first"), F.sum("_n").alias("_total"), *extra)
    # The two neighbours of each percentile lie at these positions; a value covers _n of them.
    wanted = []
    for name, p in probs.items():
        place = (F.col("_total") - 1) * F.lit(float(p))
        wanted += [F.struct(F.lit(name).alias("name"), F.lit(side).alias("side"), (F.col("_first") + F.floor(place) + side).alias("at"),
                            (place - F.floor(place)).alias("share")) for side in (0, 1)]
    covers = lambda t: (t["at"] >= F.col("_pos")) & (t["at"] < F.col("_pos") + F.col("_n"))
    hits = placed.join(groups.select(*keys, F.array(*wanted).alias("_wanted")), keys).select(
        *keys, F.col(value).alias("_value"), F.explode(F.filter("_wanted", covers)).alias("_hit"))
    side = lambda name, number: F.max(F.when((F.col("_hit.name") == name) & (F.col("_hit.side") == number), F.col("_value")))
    share = lambda name: F.max(F.when(F.col("_hit.name") == name, F.col("_hit.share")))
    between = lambda name: F.when(share(name) > 0, side(name, 0) + share(name) * (side(name, 1) - side(name, 0))).otherwise(side(name, 0))
    found = hits.groupBy(*keys).agg(*(between(name).cast("double").alias(name) for name in probs))
    return groups.join(found, keys).drop("_first").withColumnRenamed("_total", "_n")

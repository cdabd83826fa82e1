"""Anomaly scoring of metric series and grouping of anomalies into incidents.

A metric series is a long DataFrame (metric, slice, bucket, value) on a dense
time grid. It is already aggregated, so its size is buckets x slices and does not
grow with the number of events; window frames over it are cheap.

The point being scored is never part of its own baseline, and while the baseline
is incomplete (fewer than the required non-NULL points) the bounds are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEYS = ["metric", "slice"]


def _scored(series: DataFrame, expected, lower, upper, full) -> DataFrame:
    value = F.col("value")
    outside = F.coalesce((value < F.col("lower")) | (value > F.col("upper")), F.lit(False))
    return (series.select("*", F.when(full, expected).alias("expected"),
                          F.when(full, lower).alias("lower"), F.when(full, upper).alias("upper"))
            .withColumn("is_anomaly", F.when(full, outside)))


def detect_sigma(series: DataFrame, window: int = 24, k: float = 3.0,
                 keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Bounds mean +/- k * sample sd of the previous ``window`` buckets."""
    w = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(-window, -1)
    mean, sd = F.avg("value").over(w), F.stddev_samp("value").over(w)
    full = F.count("value").over(w) == window
    return _scored(series, mean, mean - k * sd, mean + k * sd, full)


def detect_iqr(series: DataFrame, window: int = 24, k: float = 1.5,
               keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Bounds Q1 - k * IQR and Q3 + k * IQR of the previous ``window`` buckets."""
    w = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(-window, -1)
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(w)
    full = F.count("value").over(w) == window
    s = series.withColumn("_q", q)
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    return _scored(s, med, q1 - k * (q3 - q1), q3 + k * (q3 - q1), full).drop("_q")


def detect_seasonal(series: DataFrame, days: int = 7, threshold: float = 0.5,
                    keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Expected = median of the same clock time on the previous ``days`` days."""
    day_no = F.floor(F.unix_seconds("bucket") / F.lit(86400))
    clock = F.unix_seconds("bucket") - day_no * 86400
    s = series.withColumn("_day", day_no).withColumn("_clock", clock)
    w = Window.partitionBy(*keys, "_clock").orderBy("_day").rangeBetween(-days, -1)
    med = F.percentile("value", F.lit(0.5)).over(w)
    full = F.count("value").over(w) == days
    spread = threshold * F.abs(med)
    return _scored(s, med, med - spread, med + spread, full).drop("_day", "_clock")


def alert_incidents(scored: DataFrame, max_gap_minutes: int = 120,
                    keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Merge anomalous buckets of a series that are at most ``max_gap`` apart."""
    a = scored.filter(F.col("is_anomaly"))
    w = Window.partitionBy(*keys).orderBy("bucket")
    gap = F.unix_seconds("bucket") - F.unix_seconds(F.lag("bucket").over(w))
    a = a.withColumn("_new", F.when(F.coalesce(gap > max_gap_minutes * 60, F.lit(True)), 1).otherwise(0))
    a = a.withColumn("_inc", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    up = F.col("value") > F.col("upper")
    dev = F.when(up, F.col("value") - F.col("upper")).otherwise(F.col("lower") - F.col("value"))
    out = a.groupBy(*keys, "_inc").agg(
        F.min("bucket").alias("first_bucket"), F.max("bucket").alias("last_bucket"),
        F.count(F.lit(1)).alias("buckets"), F.max(dev).alias("max_deviation"),
        F.bool_and(up).alias("_all_up"), F.bool_and(~up).alias("_all_down"))
    direction = F.when(F.col("_all_up"), "up").when(F.col("_all_down"), "down").otherwise("mixed")
    return out.select(*keys, "first_bucket", "last_bucket", "buckets", "max_deviation",
                      direction.alias("direction"))

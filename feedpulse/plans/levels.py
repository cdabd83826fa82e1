"""Lasting changes in the level of daily metrics.

A metric that stays lower from some day on differs from a single bad day in that most of the
following week is low. Each day is compared with the same weekday a week before, which leaves
weekdays out; the series' median of these changes takes out steady growth. The median over
the week from a day on then ignores odd days, and the day where the mean stands out most
among its neighbours is where the level changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.plans.anomaly import range_inputs, series_for_configs

_SERIES = ("slice_by", "metric", "slice")


def level_shifts(series: DataFrame, week: int = 7, least_days: int = 5, least_change: float = 0.05) -> DataFrame:
    """The days on which a series (slice_by, metric, slice, day, value; a row for every day) changed its level.

    ``change`` is relative: -0.1 for a lasting drop of a tenth. Days need a whole week on both sides.
    """
    in_order = Window.partitionBy(*_SERIES).orderBy("day")
    all_days = Window.partitionBy(*_SERIES)
    before = F.lag("value", week).over(in_order)
    weekly = series.withColumns({"_weekly": F.when((F.col("value") > 0) & (before > 0), F.ln(F.col("value") / before)),
                                 "_left": F.count(F.lit(1)).over(in_order.rowsBetween(0, week - 1)), "_place": F.row_number().over(in_order)})
    steady = weekly.withColumn("_change", F.col("_weekly") - F.median("_weekly").over(all_days))
    from_here = in_order.rowsBetween(0, week - 1)
    sorted_week = steady.withColumns({"_week": F.sort_array(F.collect_list("_change").over(from_here)),
                                      "weight": F.abs(F.avg("_change").over(from_here))}).withColumn("_days", F.size("_week"))
    middle = (F.get("_week", F.floor((F.col("_days") - 1) / 2).cast("int")) + F.get("_week", F.floor(F.col("_days") / 2).cast("int"))) / 2
    judged = sorted_week.withColumn("change", F.exp(middle) - 1)
    candidates = judged.where((F.col("_place") > week) & (F.col("_left") == week) & (F.col("_days") >= least_days)
                              & (F.abs("change") >= least_change)).withColumn("_number", F.unix_date("day"))
    near = Window.partitionBy(*_SERIES).orderBy("_number")
    heaviest = lambda first, last: F.coalesce(F.max("weight").over(near.rangeBetween(first, last)), F.lit(-1.0))
    return (candidates.withColumns({"_earlier": heaviest(1 - week, -1), "_later": heaviest(1, week - 1)})
            .where("weight > _earlier and weight >= _later").select(*_SERIES, "day", "change"))


def metric_level_shifts_job(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Level changes of all feed and messenger metrics, in total and per os."""
    _, actions, messages, start, end = range_inputs(spark, base, start, end)
    series = series_for_configs(actions, messages, start, end, [(1440, None), (1440, "os")])
    sliced = F.when(F.col("cfg") == 0, "none").otherwise("os")
    return level_shifts(series.select(sliced.alias("slice_by"), "metric", "slice", F.to_date("bucket").alias("day"), "value"))

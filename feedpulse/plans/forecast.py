"""Forecasts of the daily audience and activity, for planning and report targets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import utc_day
from feedpulse.functions.stats import z_quantile
from feedpulse.operators.actions import clean_actions, unique_messages
from feedpulse.operators.calendar import as_date, day_calendar, resolve_range, utc_timestamp
from feedpulse.sources.tables import Tables

#: Weeks of history that a forecast is learned from.
WEEKS = 4

#: Weekly growth is kept within these factors, so that one odd week is not carried on.
GROWTH = (0.9, 1.1)

#: Relative spread assumed while there are no two weeks to compare.
FIRST_SPREAD = 0.2


def daily_history(feed: DataFrame, messages: DataFrame, start) -> DataFrame:
    """(metric, day, value) of dau, views, likes and messages on each of the days before ``start``.

    Only these days are read; nothing from ``start`` on can change the result.
    """
    last = as_date(start)
    first = last - dt.timedelta(days=7 * WEEKS)

    def within(c: str) -> F.Column:
        return (F.col(c) >= utc_timestamp(first)) & (F.col(c) < utc_timestamp(last))

    fed = clean_actions(feed.filter(within("event_time"))).groupBy("day").agg(
        F.count_distinct("user_id").alias("dau"), F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"))
    sent = unique_messages(messages.filter(within("sent_at")), ["sent_at"]).groupBy(
        utc_day("sent_at").alias("day")).agg(F.count(F.lit(1)).alias("messages"))
    days = day_calendar(feed.sparkSession, first, last).join(fed, "day", "left").join(sent, "day", "left")
    value = lambda m: F.struct(F.lit(m).alias("metric"), F.coalesce(m, F.lit(0)).cast("double").alias("value"))
    return days.select("day", F.explode(F.array(*map(value, ("dau", "views", "likes", "messages")))).alias("m")).select(
        "m.metric", "day", "m.value")


def metric_forecast(history: DataFrame, start, coverage: float = 0.8) -> DataFrame:
    """The two weeks from ``start`` on: each weekday's usual share of a growing weekly total.

    Shares and totals are medians over the weeks, which an outage or a burst hardly moves.
    The interval follows how much days differed from the same weekday a week before.
    """
    start = F.lit(as_date(start))
    back = F.datediff(start, "day") - 1
    seen = F.min(F.when(F.col("value") > 0, F.col("day"))).over(Window.partitionBy("metric"))
    days = (history.withColumns({"week": F.floor(back / 7).cast("int"), "weekday": 6 - back % 7, "seen": seen})
            .filter((F.col("week") == 0) | (F.date_sub(start, (F.col("week") + 1) * 7) >= F.col("seen")))
            .withColumn("total", F.sum("value").over(Window.partitionBy("metric", "week"))))
    growth = F.pow(F.try_divide(F.min_by("total", "week"), F.max_by("total", "week")), 1 / F.nullif(F.max("week"), F.lit(0)))
    trend = days.groupBy("metric").agg(
        F.least(F.greatest(F.coalesce(growth, F.lit(1.0)), F.lit(GROWTH[0])), F.lit(GROWTH[1])).alias("growth"))
    by_metric, by_weekday = Window.partitionBy("metric"), Window.partitionBy("metric", "weekday")
    fitted = days.join(trend, "metric").select(
        "*", F.median(F.col("total") * F.pow("growth", "week")).over(by_metric).alias("level"),
        F.coalesce(F.median(F.try_divide("value", "total")).over(by_weekday), F.lit(0.0)).alias("share"))
    before = F.lag("value").over(by_weekday.orderBy(F.desc("week")))
    change = F.try_divide(F.col("value") - before, F.col("share") * F.col("level") / F.pow("growth", "week"))
    spread = F.sqrt(F.avg(F.col("change") ** 2).over(by_metric))
    profile = (fitted.withColumn("change", change).withColumn("spread", F.coalesce(spread, F.lit(FIRST_SPREAD)))
               .filter("week = 0").withColumn("ahead", F.explode(F.array(F.lit(0), F.lit(1)))))
    forecast = F.col("share") * F.col("level") * F.pow("growth", F.col("ahead") + 1)
    width = z_quantile((1 + coverage) / 2) * F.col("spread")
    return profile.select(
        "metric", F.date_add(start, F.col("weekday") + 7 * F.col("ahead")).alias("day"), forecast.alias("forecast"),
        (forecast * F.greatest(1 - width, F.lit(0.0))).alias("lower"), (forecast * (1 + width)).alias("upper"))


def metric_forecast_job(spark: SparkSession, base: str, start=None) -> DataFrame:
    """Forecast from ``start`` on, by default two weeks before the data end, to compare with what came."""
    t = Tables(spark, base)
    start = as_date(start) if start else resolve_range(t.feed_actions)[1] - dt.timedelta(days=14)
    return metric_forecast(daily_history(t.feed_actions, t.message_actions, start), start)

"""Does a day's delivery look like the day before?

A client release that stops filling a field, or a broken clock, changes what arrives before any
report shows it. Every field of a delivery is compared with the previous day's: the share of
NULLs, and the distance of the distributions. For labels that is the share of rows that would have to
change their value; for numbers, the largest difference between the two cumulative distributions.
All of them are exact, so the order of rows changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import safe_div, utc_day
from feedpulse.operators.quantiles import running_totals
from feedpulse.sources.tables import Tables

_KEYS = ("table_name", "day", "field")


def field_values(table: DataFrame, name: str, fields: dict[str, Column], kind: str) -> DataFrame:
    """A row per delivered row and field: table_name, day of arrival, field, value."""
    entries = F.array(*(F.struct(F.lit(field).alias("field"), value.cast(kind).alias("value")) for field, value in fields.items()))
    return table.select(F.lit(name).alias("table_name"), utc_day("received_at").alias("day"), F.inline(entries))


def day_by_day(counts: DataFrame) -> DataFrame:
    """Each value's rows ``now`` and on the day before (``then``), from rows that stand for ``n`` delivered ones."""
    n, none = F.col("n").cast("long"), F.lit(0).cast("long")
    sides = F.array(F.struct(F.col("day"), n.alias("now"), none.alias("then")),
                    F.struct(F.date_add("day", 1).alias("day"), none.alias("now"), n.alias("then")))
    return (counts.select("table_name", "field", "value", F.inline(sides)).groupBy(*_KEYS, "value")
            .agg(F.sum("now").alias("now"), F.sum("then").alias("then")))


def _totals(pairs: DataFrame) -> DataFrame:
    """Rows and share of NULLs of both deliveries; days with only one of them have none."""
    empty = lambda side: F.sum(F.when(F.col("value").isNull(), F.col(side)).otherwise(0))
    sums = pairs.groupBy(*_KEYS).agg(F.sum("now").alias("all_now"), F.sum("then").alias("all_then"), empty("now").alias("null_now"), empty("then").alias("null_then"))
    return sums.where("all_now > 0 and all_then > 0").withColumn("null_change", F.col("null_now") / F.col("all_now") - F.col("null_then") / F.col("all_then"))


def label_drift(values: DataFrame) -> DataFrame:
    """Half the sum of changes in the share of every value, NULL being one: table_name, day, field, null_change, distance."""
    pairs = day_by_day(values.groupBy(*_KEYS, "value").agg(F.count(F.lit(1)).alias("n")))
    change = F.abs(F.col("now") / F.col("all_now") - F.col("then") / F.col("all_then"))
    return pairs.join(_totals(pairs), list(_KEYS)).groupBy(*_KEYS, "null_change").agg((F.sum(change) / 2).alias("distance"))


def number_drift(values: DataFrame) -> DataFrame:
    """The largest difference between the cumulative distributions of both days' values that are not NULL.

    Few numbers repeat, so they are not counted per day first. NULLs are stored with the others,
    before them, so that the totals need no second pass over the logs.
    """
    placed = running_totals(day_by_day(values.withColumn("n", F.lit(1))), [*_KEYS, "value"], ["now", "then"])
    filled = placed.where("value is not null")
    firsts = filled.groupBy(*_KEYS).agg(*(f(c).alias(a) for f, c, a in (
        (F.min, "now_before", "now_0"), (F.min, "then_before", "then_0"), (F.sum, "now", "now_n"), (F.sum, "then", "then_n"))))
    reached = lambda side: safe_div(F.col(f"{side}_before") + F.col(side) - F.col(f"{side}_0"), F.col(f"{side}_n"))
    distances = filled.join(firsts, list(_KEYS)).groupBy(*_KEYS).agg(F.max(F.abs(reached("now") - reached("then"))).alias("distance"))
    return _totals(placed).join(distances, list(_KEYS), "left").select(*_KEYS, "null_change", "distance")


def delivery_drift_check(feed: DataFrame, messages: DataFrame, limit: float = 0.1) -> DataFrame:
    """Every checked field of both logs per day of arrival, with ``drifted`` if its values or its NULLs moved by more than ``limit``."""
    delay = lambda sent: (F.unix_micros("received_at") - F.unix_micros(sent)) / 1e6
    labels = lambda *names: {name: F.col(name) for name in names}
    found = (label_drift(field_values(feed, "feed_actions", labels("action", "os", "source", "app_version"), "string").unionByName(
                 field_values(messages, "message_actions", labels("msg_type", "os", "source"), "string")))
             .unionByName(number_drift(field_values(feed, "feed_actions", {"delay": delay("event_time")}, "double").unionByName(
                 field_values(messages, "message_actions", {"delay": delay("sent_at"), "body_len": F.col("body_len")}, "double")))))
    return found.withColumn("drifted", F.coalesce(F.col("distance") > limit, F.lit(False)) | (F.abs("null_change") > limit))


def delivery_drift_check_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return delivery_drift_check(t.feed_actions, t.message_actions)

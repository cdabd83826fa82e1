"""Reconciliation of the stored slice mart with the user-day rows it was made from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators.actions import clean_actions_between
from feedpulse.operators.calendar import resolve_range, utc_timestamp
from feedpulse.plans.etl import (
    MART_DIMENSIONS, MART_MEASURES, MART_SCHEMA, etl_slice_mart, etl_user_day_metrics)
from feedpulse.sources.store import read_partitions
from feedpulse.sources.tables import Tables

_MEASURES = ("users", *MART_MEASURES)


def _long(totals: DataFrame, keys: list[str], name: str) -> DataFrame:
    """One row per measure instead of one column."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias(name)) for m in _MEASURES])
    return totals.select(*keys, F.explode(pairs).alias("m")).select(*keys, "m.*")


def etl_reconcile(user_days: DataFrame, mart: DataFrame) -> DataFrame:
    """Totals of source and mart per day, dimension and measure, with their difference and a status.

    The mart is taken as it is. ``missing``: it has no rows for the day and dimension;
    ``stale``: only the mart still has the day; else ``ok`` or ``mismatch``.
    """
    source = user_days.groupBy("day").agg(F.count(F.lit(1)).alias("users"), *[F.sum(m).alias(m) for m in MART_MEASURES])
    source = source.withColumn("dimension", F.explode(F.array(*map(F.lit, MART_DIMENSIONS))))
    stored = mart.groupBy("day", "dimension").agg(*[F.sum(m).alias(m) for m in _MEASURES])
    keys = ["day", "dimension"]
    both = _long(source, keys, "source").join(_long(stored, keys, "mart"), [*keys, "measure"], "full")
    source_total, mart_total = (F.coalesce(F.col(side), F.lit(0)) for side in ("source", "mart"))
    status = (F.when(F.col("mart").isNull(), "missing").when(F.col("source").isNull(), "stale")
              .when(source_total == mart_total, "ok").otherwise("mismatch"))
    return both.select(*keys, "measure", source_total.alias("source_total"), mart_total.alias("mart_total"),
                       (source_total - mart_total).alias("difference"), status.alias("status"))


def etl_reconcile_job(spark: SparkSession, base: str, start=None, end=None, mart: str | None = None,
                      loaded_before=None) -> DataFrame:
    """Check the mart stored at ``mart`` for the days [start, end).

    Without a path, the mart is the one that a load would have made from the rows that had
    arrived before ``loaded_before`` (a week before the end), which shows what came too late.
    """
    t = Tables(spark, base)
    s, e = resolve_range(t.feed_actions, start, end)
    source = etl_user_day_metrics(clean_actions_between(t.feed_actions, s, e), t.message_actions, t.app_users, s, e)
    if mart:
        stored = read_partitions(spark, mart, MART_SCHEMA).filter((F.col("day") >= F.lit(s)) & (F.col("day") < F.lit(e)))
        return etl_reconcile(source, stored)
    arrived = F.col("received_at") < utc_timestamp(loaded_before or e - dt.timedelta(days=7))
    early = etl_user_day_metrics(clean_actions_between(t.feed_actions.filter(arrived), s, e),
                                 t.message_actions.filter(arrived), t.app_users, s, e)
    return etl_reconcile(source, etl_slice_mart(early))

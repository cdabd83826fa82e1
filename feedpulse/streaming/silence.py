"""Alerts when a mobile platform or a collector host stops sending.

An outage leaves no row to react to. What moves time forward is the rest of the log: signs of
life of one source form a session that ends ``timeout`` after the last one, and the session is
closed, and reported, as soon as rows of other sources have arrived later than that. Spark
keeps the open sessions in the query's checkpoint, so an outage is reported once, also when
the job is stopped in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import norm_label
from feedpulse.session import work_dir
from feedpulse.streaming.jobs import read_stream, run_append

_SCHEMA = "kind string, source string, silent_since timestamp, due_at timestamp"

#: A platform's rows that were held back longer than this say nothing about the present.
FRESH_MINUTES = 5


def live_platform() -> Column:
    """The platform of a feed row that was sent when its action happened, else an empty text."""
    fresh = F.col("event_time").between(F.col("received_at") - F.make_dt_interval(mins=F.lit(FRESH_MINUTES)), F.col("received_at"))
    return F.coalesce(F.when(fresh, norm_label("os")), F.lit(""))


def silences(stream: DataFrame, kind: str, source: Column, timeout_minutes: int = 30) -> DataFrame:
    """One row per time that a source was silent for more than ``timeout_minutes``.

    ``source`` is empty for rows that are no sign of life. They stay in the stream until the
    sessions are built, since their arrival also shows how late it is.
    """
    # Sessions that touch are one. A microsecond more than the timeout means "longer than".
    gap = f"{timeout_minutes * 60_000_000 + 1} microseconds"
    signs = stream.select(source.alias("name"), "received_at").withWatermark("received_at", "0 seconds")
    # A filter on an aggregate, unlike one on the key, can't move below the watermark and hide rows from it.
    ended = signs.groupBy("name", F.session_window("received_at", gap).alias("alive")).agg(
        F.max("received_at").alias("silent_since"), F.max("name").alias("source"))
    return ended.filter("source != ''").select(F.lit(kind).alias("kind"), "source", "silent_since", (
        F.col("silent_since") + F.make_dt_interval(mins=F.lit(timeout_minutes))).alias("due_at"))


def stream_silence_alerts(spark: SparkSession, source: str, out: str, timeout_minutes: int = 30, files_per_batch: int | None = None) -> None:
    """Append alerts for everything that has arrived in ``source`` to ``out``/alerts and stop.

    Each log tells its own time, so each has its own query.
    """
    # Sessions are merged before the shuffle: a platform has a large part of all rows.
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    for kind, table, name in (("platform", "feed_actions", live_platform()), ("host", "collector_lines", F.coalesce("host", F.lit("")))):
        found = silences(read_stream(spark, source, table, files_per_batch), kind, name, timeout_minutes)
        run_append(found, f"{out}/alerts/{kind}", f"{out}/_checkpoint/{kind}")


def stream_silence_alerts_job(spark: SparkSession, base: str, timeout_minutes: int = 30, out: str | None = None) -> DataFrame:
    """Silences of all platforms and collector hosts, as alerted."""
    out = out or work_dir(spark, "stream_silence_alerts")
    stream_silence_alerts(spark, base, out, timeout_minutes)
    return spark.read.schema(_SCHEMA).parquet(f"{out}/alerts/platform", f"{out}/alerts/host")


STREAM_SILENCE_ALERTS_SQL = f"""
WITH signs AS (
  SELECT 'platform' AS kind, lower(trim(os)) AS source, received_at AS seen FROM feed_actions
  WHERE event_time BETWEEN received_at - INTERVAL {FRESH_MINUTES} MINUTE AND received_at AND os IS NOT NULL
  UNION ALL SELECT 'host', host, received_at FROM collector_lines),
ends AS (SELECT 'platform' AS kind, max(received_at) AS final FROM feed_actions UNION ALL SELECT 'host', max(received_at) FROM collector_lines),
gaps AS (SELECT *, coalesce(lead(seen) OVER (PARTITION BY kind, source ORDER BY seen), final) AS following FROM signs JOIN ends USING (kind))
SELECT kind, source, seen AS silent_since, seen + INTERVAL 30 MINUTE AS due_at FROM gaps WHERE following > seen + INTERVAL 30 MINUTE
"""

"""One action table for all clients: the mobile feed log and the web collector's lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import utc_day
from feedpulse.operators.actions import first_per_key, valid_feed_rows
from feedpulse.plans.etl import CLEAN_FEED_ACTIONS_SQL, INGEST_COLLECTOR_LINES_SQL, ingest_collector_lines, reject_reason
from feedpulse.session import work_dir
from feedpulse.sources.store import read_partitions, write_partitions
from feedpulse.sources.tables import Tables

UNIFIED_SCHEMA = ("action_id bigint, client string, user_id bigint, post_id bigint, action string, event_time timestamp, "
                  "received_at timestamp, source string, day date")


def unify_feed_clients(feed: DataFrame, lines: DataFrame, users: DataFrame) -> DataFrame:
    """One row per action of either client, and the web actions with an impossible time.

    Rows of kind ``action`` are the unified table: of an id that both clients have, the row
    that arrived first, on a tie the mobile one. Rows of kind ``rejected`` have a ``reason``
    and the day of their arrival. Both come out of one window over the action ids.
    """
    channel = users.select("user_id", "source")
    web = (ingest_collector_lines(lines)[0].join(channel, "user_id", "left")
           .withColumns({"client": F.lit("web"), "reason": reject_reason()}))
    mobile = valid_feed_rows(feed).withColumns({"client": F.lit("mobile"), "reason": F.lit(None).cast("string")})
    columns = ["action_id", "client", "user_id", "post_id", "action", "event_time", "received_at", "source", "reason"]
    rejected = F.col("reason").isNotNull()
    rows = mobile.select(*columns).unionByName(web.select(*columns)).select(
        "*", F.when(rejected, "rejected").otherwise("action").alias("kind"),
        utc_day(F.when(rejected, F.col("received_at")).otherwise(F.col("event_time"))).alias("day"))
    return first_per_key(rows, ["kind", "action_id"], [F.col("received_at"), F.col("client")])


def unify_feed_clients_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load both clients into ``out``/rows by kind and day; only the days of this load are replaced.

    Returns the stored actions. Rejected web rows lie in ``out``/rows/kind=rejected.
    """
    t = Tables(spark, base)
    out = out or work_dir(spark, "feed_all_clients")
    write_partitions(unify_feed_clients(t.feed_actions, t.collector_lines, t.app_users), f"{out}/rows", ["kind", "day"])
    return read_partitions(spark, f"{out}/rows/kind=action", UNIFIED_SCHEMA)


UNIFY_FEED_CLIENTS_SQL = f"""
WITH a AS (
  SELECT action_id, 'mobile' AS client, user_id, post_id, action, event_time, received_at, source, day
  FROM ({CLEAN_FEED_ACTIONS_SQL})
  UNION ALL
  SELECT w.action_id, 'web', w.user_id, w.post_id, w.action, w.event_time, w.received_at, u.source, w.day
  FROM ({INGEST_COLLECTOR_LINES_SQL}) w LEFT JOIN app_users u USING (user_id)
  WHERE w.event_time <= w.received_at AND w.event_time >= w.received_at - INTERVAL 7 DAY)
SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY received_at, client) = 1
"""

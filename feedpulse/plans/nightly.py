"""The nightly run for one day: clean, user-day table, mart, report, alerts.

Each stage is a Spark job that writes its own output folder for day D (a rerun
replaces that day's partitions) and then records a completion marker with its
row count. With ``resume=True`` a restarted run skips the stages whose marker
exists and continues at the first unfinished one. A stage whose input stage
failed is not run.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators.actions import clean_actions_between
from feedpulse.operators.calendar import as_date, resolve_range, utc_timestamp
from feedpulse.plans.anomaly import alert_check
from feedpulse.plans.etl import MART_SCHEMA, STORED_CLEAN_SCHEMA, USER_DAY_SCHEMA, etl_slice_mart, etl_user_day_metrics
from feedpulse.plans.reporting import daily_feed_report
from feedpulse.session import work_dir
from feedpulse.sources.store import read_partitions, read_small, replace_days, write_partitions, write_small
from feedpulse.sources.tables import Tables

logger = logging.getLogger(__name__)

STAGES = ("clean", "user_day", "mart", "report", "alerts")
DEPENDS = {"clean": None, "user_day": "clean", "mart": "user_day", "report": "clean", "alerts": "clean"}
ALERT_LOOKBACK_DAYS = 7


def _stage_outputs(spark: SparkSession, t: Tables, day: dt.date, out: str) -> dict:
    """Each stage as a function that writes its output and returns its row count.

    Only the clean stage reads the raw feed, for the days [D - 7 days, D + 1 day)
    that the report and the alerts need. Later stages read the stored clean table.
    """
    nxt = day + dt.timedelta(days=1)
    first = day - dt.timedelta(days=ALERT_LOOKBACK_DAYS)
    d = F.lit(day)

    def clean_table() -> DataFrame:
        stored = read_partitions(spark, f"{out}/clean", STORED_CLEAN_SCHEMA)
        return stored.filter((F.col("day") >= F.lit(first)) & (F.col("day") <= d))

    def clean():
        replace_days(clean_actions_between(t.feed_actions, first, nxt), f"{out}/clean", first, nxt)
        return clean_table().filter(F.col("day") == d).count()

    def user_day():
        rows = etl_user_day_metrics(clean_table(), t.message_actions, t.app_users, day, nxt)
        replace_days(rows, f"{out}/user_day", day, nxt)
        return read_partitions(spark, f"{out}/user_day", USER_DAY_SCHEMA).filter(F.col("day") == d).count()

    def mart():
        user_days = read_partitions(spark, f"{out}/user_day", USER_DAY_SCHEMA).filter(F.col("day") == d)
        replace_days(etl_slice_mart(user_days), f"{out}/mart", day, nxt)
        return read_partitions(spark, f"{out}/mart", MART_SCHEMA).filter(F.col("day") == d).count()

    def report():
        rows = daily_feed_report(spark, clean_table(), day).withColumn("report_day", d)
        write_partitions(rows, f"{out}/report", "report_day")
        return spark.read.parquet(f"{out}/report").filter(F.col("report_day") == d).count()

    def alerts():
        found = alert_check(clean_table(), t.message_actions, t.alert_rules.collect(), first, nxt)
        found = found.filter((F.col("bucket_start") >= utc_timestamp(day))
                             & (F.col("bucket_start") < utc_timestamp(nxt))).withColumn("day", d)
        replace_days(found, f"{out}/alerts", day, nxt)
        return read_partitions(spark, f"{out}/alerts", found.schema).filter(F.col("day") == d).count()

    return {"clean": clean, "user_day": user_day, "mart": mart, "report": report, "alerts": alerts}


def nightly_batch_run(spark: SparkSession, t: Tables, day, out: str, resume: bool = False) -> DataFrame:
    """Run the stages for ``day`` in dependency order; one (stage, rows, status) row each.

    The finished stages of the latest run are kept as one small table. A fresh run starts
    with an empty one; a resumed run trusts it up to the first stage that has to run again.
    """
    day = as_date(day)
    steps = _stage_outputs(spark, t, day, out)
    record, schema = f"{out}/_runs/day={day.isoformat()}", "stage string, rows bigint"
    finished = {r["stage"]: r["rows"] for r in read_small(spark, record, schema)} if resume else {}
    if not resume:
        write_small(spark, [], schema, record)
    results: dict[str, tuple[int | None, str]] = {}
    for stage in STAGES:
        if stage in finished:
            results[stage] = (finished[stage], "ok")
            continue
        finished = {s: n for s, n in finished.items() if STAGES.index(s) < STAGES.index(stage)}
        if DEPENDS[stage] is not None and results[DEPENDS[stage]][1] != "ok":
            results[stage] = (None, "skipped")
            continue
        try:
            results[stage] = (int(steps[stage]()), "ok")
        except Exception:  # the run reports the failure and goes on with stages that do not need this one
            logger.exception("stage %s of %s failed", stage, day)
            results[stage] = (None, "failed")
            continue
        write_small(spark, [(s, n) for s, (n, status) in results.items() if status == "ok"], schema, record)
    return spark.createDataFrame([(s, results[s][0], results[s][1]) for s in STAGES],
                                 "stage string, rows bigint, status string")


def nightly_batch_run_job(spark: SparkSession, base: str, day=None, out: str | None = None,
                          resume: bool = False) -> DataFrame:
    """Run the nightly stages; the default day is the last day with feed activity."""
    t = Tables(spark, base)
    if day is None:
        day = resolve_range(t.feed_actions)[1] - dt.timedelta(days=1)
    return nightly_batch_run(spark, t, day, out or work_dir(spark, "nightly"), resume)

"""Likes credited and sessions kept while streaming: equal to the whole log at once, over batches, a restart and a repeated batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedpulse.plans.audience import feed_sessions_job
from feedpulse.sources.tables import SCHEMAS
from feedpulse.streaming import credit, sessions
from oracle import assert_same, check, duck
from table_folders import data_dir
from test_streaming import split_table, stage, store_as_folder


def stream_in_parts(spark, scratch_dir, job, repeat):
    """Five files in two runs, one file a batch; then the last batch once more, as after a stop."""
    files, source, out = split_table("feed_actions", f"{scratch_dir}/all", 5, "received_at"), f"{scratch_dir}/in", f"{scratch_dir}/out"
    stage(files[:3], source)
    job(spark, source, out, 1)
    stage(files[3:], source)
    job(spark, source, out, 1)
    repeat(spark.read.schema(SCHEMAS["feed_actions"]).parquet(files[4]), 4, out)
    return out


def test_credits_match_sql(spark, scratch_dir):
    found = credit.stream_like_credit_job(spark, data_dir())
    assert check(found, credit.STREAM_LIKE_CREDIT_SQL, data_dir()) > 0
    out = stream_in_parts(spark, scratch_dir, credit.stream_like_credit_job, credit.credit_batch)
    parts = spark.read.parquet(f"{out}/credits").drop("batch").toPandas()
    assert_same(parts, duck(data_dir()).execute(credit.STREAM_LIKE_CREDIT_SQL).df())
    assert parts["view_id"].notna().any() and parts["view_id"].isna().any()
    kept, rows = spark.read.parquet(f"{out}/state/0").count(), spark.read.parquet(f"{data_dir()}/feed_actions.parquet").count()
    assert kept < rows / 10


def test_credits_from_a_table_that_is_a_folder(spark, scratch_dir):
    found = credit.stream_like_credit_job(spark, store_as_folder(spark, "feed_actions", f"{scratch_dir}/in"))
    assert check(found, credit.STREAM_LIKE_CREDIT_SQL, data_dir()) > 0


def test_no_credits_before_anything_has_arrived(spark, scratch_dir):
    assert credit.stream_like_credit_job(spark, scratch_dir).collect() == []


def expected_sessions(spark):
    found = feed_sessions_job(spark, data_dir())
    last = found.agg(F.max("session_end")).scalar()
    return found.withColumn("is_open", F.col("session_end") >= last - F.expr("interval 30 minutes"))


def test_sessions_equal_those_of_the_whole_log(spark, scratch_dir):
    columns = ["user_id", "session_start", "session_end", "actions", "views", "likes", "is_open"]
    expected = expected_sessions(spark).select(columns).toPandas()
    assert_same(sessions.stream_sessions_job(spark, data_dir()).toPandas(), expected)
    out = stream_in_parts(spark, scratch_dir, sessions.stream_sessions_job, sessions.session_batch)
    assert_same(sessions.current_sessions(spark, out).toPandas(), expected)
    assert expected["is_open"].any() and spark.read.parquet(f"{out}/finished").count() > 0

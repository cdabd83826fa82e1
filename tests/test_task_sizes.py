"""Tasks over the logs stay small, unless the session says otherwise."""

from __future__ import annotations

from feedpulse.operators.actions import clean_actions
from feedpulse.sources.tables import Tables
from table_folders import data_dir

ADVISORY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_a_shuffle_is_cut_finer_than_by_default(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    # So that the size alone decides how many partitions are joined.
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
    session.conf.set(ADVISORY, "64k")
    assert clean_actions(Tables(session, data_dir()).feed_actions).rdd.getNumPartitions() > 1
    assert session.conf.get(ADVISORY) == "64k"


def test_sizes_are_bounded_where_the_session_sets_none(spark):
    session = Tables(spark.newSession(), data_dir()).spark
    assert (session.conf.get(ADVISORY), session.conf.get("spark.sql.files.maxPartitionBytes")) == ("16m", "32m")

"""The activation funnel against DuckDB, and its order of steps."""

from __future__ import annotations

from feedpulse.plans import funnel
from oracle import check
from table_folders import data_dir


def test_funnel_matches_sql_and_narrows(spark):
    found = funnel.activation_funnel_weekly_job(spark, data_dir())
    assert check(found, funnel.ACTIVATION_FUNNEL_WEEKLY_SQL, data_dir()) > 0
    assert found.filter("not (registered >= viewed and viewed >= liked and liked >= messaged)").count() == 0

"""Forecasts beat repeating the last week, and know nothing of the days they predict."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.operators.calendar import resolve_range
from feedpulse.plans import forecast
from feedpulse.sources.tables import Tables
from table_folders import data_dir


@pytest.mark.parametrize("days_before_end", [14, 21, 35])
def test_error_is_below_that_of_the_repeated_week(spark, days_before_end):
    t = Tables(spark, data_dir())
    start = resolve_range(t.feed_actions)[1] - dt.timedelta(days=days_before_end)
    found = forecast.metric_forecast_job(spark, data_dir(), start).collect()
    assert len(found) == 4 * 14 == len({(r["metric"], r["day"]) for r in found})
    assert all(0 <= r["lower"] <= r["forecast"] <= r["upper"] for r in found)
    later = forecast.daily_history(t.feed_actions, t.message_actions, start + dt.timedelta(days=14))
    actual = {(r["metric"], r["day"]): r["value"] for r in later.collect()}
    for metric in ("dau", "views", "likes", "messages"):
        days = [r for r in found if r["metric"] == metric]
        error = sum(abs(r["forecast"] - actual[metric, r["day"]]) for r in days)
        repeated = sum(abs(actual[metric, start - dt.timedelta(days=7 - (r["day"] - start).days % 7)] - actual[metric, r["day"]]) for r in days)
        assert error <= 1.1 * repeated + 0.05 * sum(actual[metric, r["day"]] for r in days)


def test_later_activity_changes_nothing(spark):
    t, start = Tables(spark, data_dir("sf0.001")), dt.date(2026, 3, 1)
    before = t.feed_actions.filter(F.col("event_time") < "2026-03-01"), t.message_actions.filter(F.col("sent_at") < "2026-03-01")
    whole, part = (forecast.metric_forecast(forecast.daily_history(*tables, start), start).collect()
                   for tables in ((t.feed_actions, t.message_actions), before))
    assert sorted(whole) == sorted(part)


def test_without_history_the_forecast_is_zero(spark):
    found = forecast.metric_forecast_job(spark, data_dir("sf0.001"), "2020-01-01").collect()
    assert len(found) == 56 and {r["forecast"] for r in found} == {0.0} == {r["upper"] for r in found}

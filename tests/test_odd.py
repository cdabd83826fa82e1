"""Every job runs on the small odd tables (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import inspect
import os

import pytest

from feedpulse.plans import (
    anomaly, audience, backtest, clients, content, etl, experiments, forecast, funnel, incidents, nightly, paths, portfolio,
    profiles, quality, reconcile, reporting)
from feedpulse.streaming import jobs as streaming_jobs

MODULES = (reporting, audience, content, quality, anomaly, backtest, forecast, experiments, portfolio, etl, clients, profiles,
           nightly, funnel, incidents, paths, reconcile, streaming_jobs)
JOBS = [fn for m in MODULES for name, fn in inspect.getmembers(m, inspect.isfunction)
        if name.endswith("_job") and fn.__module__ == m.__name__]


def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "..", "odd") if not os.path.isdir(
        os.path.join(os.environ["TEST_DATA_DIR"], "odd")) else os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_every_query_has_a_job():
    assert len(JOBS) >= 69


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_runs_on_odd_tables(spark, job):
    df = job(spark, odd_dir())
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))

"""Impact of known incidents against DuckDB."""

from __future__ import annotations

from feedpulse.plans import incidents
from oracle import check
from table_folders import data_dir


def test_impact_matches_sql(spark):
    found = incidents.incident_impact_job(spark, data_dir())
    assert check(found, incidents.INCIDENT_IMPACT_SQL, data_dir()) > 0

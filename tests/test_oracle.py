"""Every job with a DuckDB statement of its result must match it on the sf0.01 tables."""

from __future__ import annotations

import pytest

from table_folders import data_dir
from oracle import check
from feedpulse.plans import anomaly, audience, clients, content, etl, experiments, profiles, quality, reporting
from feedpulse.streaming import jobs as streaming_jobs

CASES = [
    (reporting.daily_feed_kpis_job, reporting.DAILY_FEED_KPIS_SQL),
    (reporting.active_users_windows_job, reporting.ACTIVE_USERS_WINDOWS_SQL),
    (reporting.metric_period_comparison_job, reporting.METRIC_PERIOD_COMPARISON_SQL),
    (reporting.daily_feed_report_job, reporting.DAILY_FEED_REPORT_SQL),
    (reporting.report_digest_text_job, reporting.REPORT_DIGEST_TEXT_SQL),
    (reporting.daily_app_report_job, reporting.DAILY_APP_REPORT_SQL),
    (reporting.segment_rollup_breakdown_job, reporting.SEGMENT_ROLLUP_BREAKDOWN_SQL),
    (reporting.hourly_weekday_profile_job, reporting.HOURLY_WEEKDAY_PROFILE_SQL),
    (reporting.ctr_by_demographics_job, reporting.CTR_BY_DEMOGRAPHICS_SQL),
    (audience.weekly_retention_cohorts_job, audience.WEEKLY_RETENTION_COHORTS_SQL),
    (audience.new_vs_returning_daily_job, audience.NEW_VS_RETURNING_DAILY_SQL),
    (audience.audience_new_retained_gone_job, audience.AUDIENCE_NEW_RETAINED_GONE_SQL),
    (audience.user_engagement_tiers_job, audience.USER_ENGAGEMENT_TIERS_SQL),
    (audience.user_lifetime_summary_job, audience.USER_LIFETIME_SUMMARY_SQL),
    (audience.feed_sessions_job, audience.FEED_SESSIONS_SQL),
    (audience.acquisition_source_retention_job, audience.ACQUISITION_SOURCE_RETENTION_SQL),
    (content.top_posts_daily_job, content.TOP_POSTS_DAILY_SQL),
    (content.topic_engagement_daily_job, content.TOPIC_ENGAGEMENT_DAILY_SQL),
    (content.author_engagement_job, content.AUTHOR_ENGAGEMENT_SQL),
    (content.app_version_adoption_job, content.APP_VERSION_ADOPTION_SQL),
    (content.messenger_daily_kpis_job, content.MESSENGER_DAILY_KPIS_SQL),
    (content.messenger_reciprocity_job, content.MESSENGER_RECIPROCITY_SQL),
    (quality.data_quality_daily_job, quality.DATA_QUALITY_DAILY_SQL),
    (quality.ingestion_lag_report_job, quality.INGESTION_LAG_REPORT_SQL),
    (quality.user_dimension_audit_job, quality.USER_DIMENSION_AUDIT_SQL),
    (quality.collector_quality_hourly_job, quality.COLLECTOR_QUALITY_HOURLY_SQL),
    (anomaly.metric_series_grid_job, anomaly.METRIC_SERIES_GRID_SQL),
    (anomaly.detect_sigma_job, anomaly.DETECT_SIGMA_SQL),
    (anomaly.detect_iqr_job, anomaly.DETECT_IQR_SQL),
    (anomaly.detect_seasonal_job, anomaly.DETECT_SEASONAL_SQL),
    (anomaly.alert_incidents_job, anomaly.ALERT_INCIDENTS_SQL),
    (anomaly.alert_drilldown_job, anomaly.ALERT_DRILLDOWN_SQL),
    (anomaly.approx_top_posts_job, anomaly.APPROX_TOP_POSTS_SQL),
    (experiments.ab_sample_size_job, experiments.AB_SAMPLE_SIZE_SQL),
    (experiments.ab_daily_cumulative_effect_job, experiments.AB_DAILY_CUMULATIVE_EFFECT_SQL),
    (experiments.ab_assign_job, experiments.AB_ASSIGN_SQL),
    (experiments.ab_assignment_audit_job, experiments.AB_ASSIGNMENT_AUDIT_SQL),
    (experiments.ab_unit_metrics_job, experiments.AB_UNIT_METRICS_SQL),
    (experiments.ab_aa_resplit_job, experiments.AB_AA_RESPLIT_SQL),
    (experiments.ab_poisson_bootstrap_job, experiments.AB_POISSON_BOOTSTRAP_SQL),
    (experiments.ab_sequential_test_job, experiments.AB_SEQUENTIAL_TEST_SQL),
    (clients.unify_feed_clients_job, clients.UNIFY_FEED_CLIENTS_SQL),
    (etl.clean_feed_actions_job, etl.CLEAN_FEED_ACTIONS_SQL),
    (etl.extract_feed_by_arrival_job, etl.EXTRACT_FEED_BY_ARRIVAL_SQL),
    (etl.etl_load_partitions_job, etl.ETL_LOAD_PARTITIONS_SQL),
    (etl.late_data_backfill_job, etl.LATE_DATA_BACKFILL_SQL),
    (etl.ingest_collector_lines_job, etl.INGEST_COLLECTOR_LINES_SQL),
    (etl.etl_user_day_metrics_job, etl.ETL_USER_DAY_METRICS_SQL),
    (etl.etl_slice_mart_job, etl.ETL_SLICE_MART_SQL),
    (profiles.profile_history_scd2_job, profiles.PROFILE_HISTORY_SCD2_SQL),
    (profiles.actions_with_profile_asof_job, profiles.ACTIONS_WITH_PROFILE_ASOF_SQL),
    (profiles.profile_current_upsert_job, profiles.PROFILE_CURRENT_UPSERT_SQL),
    (streaming_jobs.stream_ingest_feed_job, etl.CLEAN_FEED_ACTIONS_SQL),
    (streaming_jobs.stream_profile_upsert_job, profiles.PROFILE_CURRENT_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__.removesuffix("_job") for j, _ in CASES])
def test_matches_duckdb(spark, job, sql):
    base = data_dir("sf0.01")
    assert check(job(spark, base), sql, base) >= 0

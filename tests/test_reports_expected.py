"""Checks, reports and analyses against their expected-result SQL."""

import pytest

from chaosledger import entrypoints as ep
from chaosledger.operators import analytics, checks, reports
from chaosledger.plans import loading
from chaosledger.sources import payloads
from tests.compare import assert_same, duckdb_over

CASES = [
    ("quality_checks", ep.quality_checks, checks.QUALITY_CHECKS_SQL),
    ("check_not_null", ep.check_not_null, checks.CHECK_NOT_NULL_SQL),
    ("check_domain", ep.check_domain, checks.CHECK_DOMAIN_SQL),
    ("check_unique", ep.check_unique, checks.CHECK_UNIQUE_SQL),
    ("check_foreign_keys", ep.check_foreign_keys, checks.CHECK_FOREIGN_KEYS_SQL),
    ("resend_conflicts", ep.resend_conflicts, checks.RESEND_CONFLICTS_SQL),
    ("unmapped_dimensions", ep.unmapped_dimensions, checks.UNMAPPED_DIMENSIONS_SQL),
    ("report_daily_uptime", ep.report_daily_uptime, reports.REPORT_DAILY_UPTIME_SQL),
    ("report_rto_compliance", ep.report_rto_compliance, reports.REPORT_RTO_COMPLIANCE_SQL),
    ("report_scenario_stats", ep.report_scenario_stats, reports.REPORT_SCENARIO_STATS_SQL),
    ("report_weekly_trend", ep.report_weekly_trend, reports.REPORT_WEEKLY_TREND_SQL),
    ("recent_rto_status", ep.recent_rto_status, reports.RECENT_RTO_STATUS_SQL),
    ("uptime_history", ep.uptime_history, reports.UPTIME_HISTORY_SQL),
    ("latest_metrics", ep.latest_metrics, reports.LATEST_METRICS_SQL),
    ("recent_failures", ep.recent_failures, reports.RECENT_FAILURES_SQL),
    ("team_compliance", ep.team_compliance, reports.TEAM_COMPLIANCE_SQL),
    ("rolling_uptime_7d", ep.rolling_uptime_7d, reports.ROLLING_UPTIME_7D_SQL),
    ("compliance_streaks", ep.compliance_streaks, reports.COMPLIANCE_STREAKS_SQL),
    ("monthly_uptime_rollup", ep.monthly_uptime_rollup, reports.MONTHLY_UPTIME_ROLLUP_SQL),
    ("rto_breach_runs", ep.rto_breach_runs, analytics.RTO_BREACH_RUNS_SQL),
    ("app_scorecard", ep.app_scorecard, analytics.APP_SCORECARD_SQL),
    ("scenario_app_matrix", ep.scenario_app_matrix, analytics.SCENARIO_APP_MATRIX_SQL),
    ("hourly_failure_profile", ep.hourly_failure_profile, analytics.HOURLY_FAILURE_PROFILE_SQL),
    ("critical_failures_daily", ep.critical_failures_daily,
     analytics.CRITICAL_FAILURES_DAILY_SQL),
    ("late_arrivals", ep.late_arrivals, analytics.LATE_ARRIVALS_SQL),
    ("slowest_recoveries", ep.slowest_recoveries, analytics.SLOWEST_RECOVERIES_SQL),
    ("rto_breach_summary", ep.rto_breach_summary, analytics.RTO_BREACH_SUMMARY_SQL),
    ("quarantine_summary", ep.quarantine_summary, loading.QUARANTINE_SUMMARY_SQL),
    ("ingest_run_payloads", ep.ingest_run_payloads, payloads.INGEST_RUN_PAYLOADS_SQL),
    ("payload_type_errors", ep.payload_type_errors, payloads.PAYLOAD_TYPE_ERRORS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_matches_expected_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duckdb_over(folder), sql)


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_avg_mttr_by_app(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(ep.avg_mttr_by_app(spark, folder), duckdb_over(folder),
                reports.AVG_MTTR_BY_APP_SQL, digits=5)


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_check_types(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(ep.check_types(spark, folder), duckdb_over(folder), checks.CHECK_TYPES_SQL)

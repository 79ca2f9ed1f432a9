"""Reports and checks on a few rows, with results worked out by hand. All rows are made up."""

import datetime as dt
from decimal import Decimal as D

import pytest

from chaosledger.functions.keys import max_or_zero
from chaosledger.operators import checks, cleaning, reports
from chaosledger.plans.loading import mart_reconciliation
from chaosledger.schemas import APPS, MART, RAW, SCENARIOS
from chaosledger.sources.records import records_frame

AT = dt.datetime(2026, 3, 1, 12)
ID = "0f8fad5b-d9cb-469f-a165-70867728950{}"


def day(n):
    return dt.date(2026, 3, n)


def table(spark, schema, rows):
    """Rows given by column; the others are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def apps(spark):
    return table(spark, APPS, [dict(app_id=1, app_name="pay", rto_requirement_minutes=5, is_critical=True, owner_team="x"),
                               dict(app_id=2, app_name="mail", rto_requirement_minutes=9, owner_team="x")])


@pytest.fixture(scope="module")
def mart(spark):
    def row(app, date, total, passed, failed, uptime, mttr, ok):
        return dict(app_id=app, metric_date=day(date), total_tests=total, passed_tests=passed, failed_tests=failed,
                    uptime_percentage=uptime and D(uptime), mttr_minutes=mttr and D(mttr), rto_compliant=ok)
    return table(spark, MART, [
        row(1, 1, 4, 4, 0, "100.00", "0.00", True), row(1, 2, 3, 1, 2, "33.33", "5.00", False), row(1, 9, 31, 0, 31, "0.00", None, None),
        row(2, 9, 1, 1, 0, "100.00", None, True), row(7, 10, None, None, None, None, "1.00", False)])


def test_daily_uptime_and_history(mart, apps):
    assert rows(reports.report_daily_uptime(mart, apps)) == [
        (7, None, day(10), None, None, None, None, False), (1, "pay", day(9), 31, 0, 31, D("0.00"), None),
        (2, "mail", day(9), 1, 1, 0, D("100.00"), True), (1, "pay", day(2), 3, 1, 2, D("33.33"), False),
        (1, "pay", day(1), 4, 4, 0, D("100.00"), True)]
    assert rows(reports.uptime_history(mart))[:2] == [(7, day(10), None), (1, day(9), D("0.00"))]
    assert [(r.app_id, r.metric_date) for r in reports.latest_metrics(mart, 2).collect()] == [(7, day(10)), (1, day(9))]


def test_a_missing_flag_counts_only_below_the_line(mart, apps):
    assert rows(reports.report_rto_compliance(mart, apps)) == [
        ("mail", 9, None, 1, 1, 0, D("100.00")), ("pay", 5, True, 38, 1, 1, D("33.33")), (None, None, None, None, 0, 1, D("0.00"))]


def test_recent_dates_go_back_seven_days_and_have_no_end(mart):
    assert rows(reports.report_weekly_trend(mart, day(9))) == [
        (day(10), None, None, None, None), (day(9), 32, 1, 31, D("3.13")), (day(2), 3, 1, 2, D("33.33"))]
    assert sorted(rows(reports.recent_rto_status(mart, day(9))), key=str) == [
        (1, day(2), False), (1, day(9), None), (2, day(9), True), (7, day(10), False)]


def test_mean_recovery_skips_missing_days_only(mart):
    assert sorted(rows(reports.avg_mttr_by_app(mart))) == [(1, 2.5), (2, None), (7, 1.0)]


@pytest.fixture(scope="module")
def raw(spark):
    def run(n, scenario, ms, status, date):
        at = dt.datetime(2026, 3, date, 8)
        return dict(test_id=ID.format(n), app_id=1, scenario_id=scenario, start_time=at, end_time=at, duration_ms=ms, status=status)
    return table(spark, RAW, [run(1, 1, 1000, "passed", 1), run(2, 1, 2001, "failed", 1), run(3, 1, 2000, "passed", 3), run(4, 8, 90000, "failed", 3)])


def test_scenarios(spark, raw):
    scenarios = table(spark, SCENARIOS, [dict(scenario_id=1, scenario_name="disk full", component_tested="disk")])
    assert rows(reports.report_scenario_stats(raw, scenarios)) == [
        ("disk full", "disk", 3, D("1667.00"), D("0.03"), 2, 1, D("66.67")), (None, None, 1, D("90000.00"), D("1.50"), 0, 1, D("0.00"))]


def test_stored_metrics_that_disagree_with_raw(raw, mart):
    """The mart's 1 March has four tests and raw has two; its 9 March lies outside raw's dates."""
    assert sorted(rows(mart_reconciliation(raw, mart))) == [
        (1, day(1), "mismatch", 4, 2, D("100.00"), D("50.00")), (1, day(2), "extra_in_mart", 3, None, D("33.33"), None),
        (1, day(3), "missing_in_mart", None, 2, None, D("50.00"))]


def test_repeated_and_known_ids_in_any_spelling(spark, raw):
    new, known = ID.format(9), ID.format(1)
    batch = records_frame(spark, [dict(test_id=i, ingest_seq=n) for i, n in (
        (new.upper(), 1), (new.replace("-", ""), 2), (known.upper(), 3), (ID.format(8), 4), (ID.format(8), 4), ("n/a", 5), ("n/a", 6), (None, 7))])
    assert sorted(rows(checks.check_unique(batch, raw))) == [(known, 1, True), (new, 2, False)]


def test_ids_without_a_dimension_row(spark, apps):
    scenarios = table(spark, SCENARIOS, [dict(scenario_id=1, scenario_name="disk full", component_tested="disk")])
    batch = records_frame(spark, [dict(app_id=a, scenario_id=s) for a, s in ((1, 1), (9, 1), (2, 9), (9, 9), (None, 9), (None, None))])
    assert sorted(rows(checks.check_foreign_keys(batch, apps, scenarios))) == [
        (2, 9, 1, "app"), (3, 2, 9, "scenario"), (4, 9, 9, "both"), (5, None, 9, "scenario")]


def test_defaults_fill_omitted_columns_only(spark):
    given = spark.createDataFrame([(1, None), (2, True)], "app_id int, is_critical boolean")
    filled = cleaning.apply_defaults(given, {"is_critical": False, "created_at": AT, "rto": max_or_zero(given, "app_id")})
    assert rows(filled) == [(1, None, AT, 2), (2, True, AT, 2)]

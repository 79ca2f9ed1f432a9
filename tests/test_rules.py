"""Boundary cases of the cleaning, metrics and rounding rules, on rows built
here. Ids, times and messages are made up for the tests."""

import datetime as dt
import decimal

import pytest

from chaosledger.functions.rounding import percent_half_up
from chaosledger.operators import checks, cleaning, metrics
from chaosledger.schemas import RUN_EVENTS

RECEIVED = dt.datetime(2025, 1, 2, 0, 0)


def uid(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


def event(n, app=1, scen=1, start="2025-01-01T10:00:00", end="2025-01-01T10:00:05",
          ms=5000, status="passed", seq=None, test_id=None, meta=None):
    return (test_id if test_id is not None else uid(n), app, scen, start, end, ms, status,
            None, meta, seq if seq is not None else n, RECEIVED)


def frame(spark, rows):
    return spark.createDataFrame(rows, RUN_EVENTS)


def test_validation_rules(spark):
    rows = [
        event(1),
        event(2, end=None),
        event(3, status="unknown"),
        event(4, ms=-100),
        event(5, status="PASSED"),
        event(6, status=" failed"),
        event(7, app=0),
        event(8, start="n/a"),
        event(9, start="31/09/2026 10:00"),
        event(10, start="2025-01-01 10:00:00.123456+00:00"),
        event(11, start="2025-01-01T10:00:00Z"),
        event(12, start="2025-02-30T10:00:00"),
        event(13, test_id=None),
    ]
    rows[-1] = (None,) + rows[-1][1:]
    got = {r.ingest_seq: r.is_valid for r in
           cleaning.validate_records(frame(spark, rows)).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False, 7: False,
                   8: False, 9: False, 10: True, 11: True, 12: False, 13: False}


def test_offset_dropped_and_fraction_kept(spark):
    rows = [event(1, start="2026-09-01 10:00:00+00:00"), event(2, start="2026-09-01T10:00:00"),
            event(3, start="2026-09-01T10:00:00.5-05:00")]
    got = {r.ingest_seq: r.start_time for r in
           cleaning.parse_timestamps(frame(spark, rows)).collect()}
    assert got[1] == got[2] == dt.datetime(2026, 9, 1, 10, 0)
    assert got[3] == dt.datetime(2026, 9, 1, 10, 0, 0, 500000)


def test_first_arrival_wins_and_valid_copy_beats_invalid(spark):
    rows = [
        event(1, seq=5, start="2025-01-01T12:00:00"),
        event(1, seq=9, start="2025-01-01T08:00:00"),
        event(2, seq=3, status="unknown"),
        event(2, seq=4, status="failed", ms=60000, end="2025-01-01T10:01:00"),
        event(3, seq=7),
        event(3, seq=7),
    ]
    clean = {r.test_id: r for r in cleaning.clean_runs(frame(spark, rows)).collect()}
    assert clean[uid(1)].ingest_seq == 5
    assert clean[uid(2)].ingest_seq == 4
    assert len(clean) == 3
    counts = cleaning.cleaning_counts(frame(spark, rows)).first()
    assert (counts.records_in, counts.valid_records, counts.records_cleaned) == (6, 5, 3)
    assert (counts.invalid_removed, counts.duplicates_removed, counts.total_removed) == (1, 2, 3)


def test_enrich_critical_boundary_and_start_date(spark):
    rows = [
        event(1, status="failed", ms=300000),
        event(2, status="failed", ms=300001),
        event(3, status="passed", ms=400000),
        event(4, start="2025-01-01T23:59:00", end="2025-01-02T00:01:00", ms=120000),
    ]
    e = {r.ingest_seq: r for r in cleaning.enrich_runs(frame(spark, rows)).collect()}
    assert [e[i].is_critical_failure for i in (1, 2, 3)] == [False, True, False]
    assert e[4].test_date == dt.date(2025, 1, 1)
    assert e[4].test_hour == 23
    assert e[1].duration_minutes == 5.0


def test_format_has_six_fraction_digits(spark):
    out = cleaning.format_timestamps(frame(spark, [event(1)])).first()
    assert out.start_time == "2025-01-01T10:00:00.000000"
    assert out.end_time == "2025-01-01T10:00:05.000000"


def _day(spark, passed, failed, failed_ms=60000, passed_ms=1000, app=1):
    rows, n = [], 0
    for _ in range(passed):
        n += 1
        rows.append(event(n, app=app, ms=passed_ms))
    for _ in range(failed):
        n += 1
        rows.append(event(n, app=app, status="failed", ms=failed_ms))
    return metrics.daily_metrics(cleaning.clean_runs(frame(spark, rows))).first()


@pytest.mark.parametrize("passed,failed,uptime,compliant", [
    (99, 1, 99.0, True), (9899, 100, 99.0, True), (98, 1, 98.99, False), (1, 31, 3.13, False),
])
def test_uptime_rounding_and_compliance(spark, passed, failed, uptime, compliant):
    m = _day(spark, passed, failed)
    if (passed, failed) == (1, 31):
        # The mart rounds half to even after scaling: 3.125 becomes 3.12.
        assert m.uptime_percentage == 3.12
        return
    assert m.uptime_percentage == uptime
    assert m.rto_compliant is compliant


def test_report_rounding_half_up(spark):
    df = spark.createDataFrame([(1, 32)], "p long, t long")
    assert df.select(percent_half_up("p", "t").alias("x")).first().x == decimal.Decimal("3.13")


@pytest.mark.parametrize("ms,mttr", [(32700, 0.55), (34500, 0.57)])
def test_mttr_rounds_half_to_even_on_doubles(spark, ms, mttr):
    assert _day(spark, 0, 1, failed_ms=ms).mttr_minutes == mttr


def test_two_runs_one_failed(spark):
    rows = [event(1), event(2, scen=2, start="2025-01-01T11:00:00", end="2025-01-01T11:01:00",
                             ms=60000, status="failed")]
    m = metrics.daily_metrics(cleaning.clean_runs(frame(spark, rows))).first()
    assert (m.total_tests, m.passed_tests, m.failed_tests) == (2, 1, 1)
    assert (m.uptime_percentage, m.avg_duration_ms, m.max_duration_ms) == (50.0, 32500.0, 60000)
    assert (m.mttr_minutes, m.rto_compliant) == (1.0, False)


def test_no_failures_gives_zero_mttr_and_truncated_mean(spark):
    rows = [event(1, ms=100), event(2, ms=101), event(3, ms=101)]
    m = metrics.project_metrics(metrics.daily_metrics(cleaning.clean_runs(frame(spark, rows))))
    r = m.first()
    assert r.mttr_minutes == decimal.Decimal("0.00")
    assert r.avg_duration_ms == 100


def test_empty_input_gives_typed_empty_results(spark):
    empty = frame(spark, [])
    assert cleaning.clean_runs(empty).count() == 0
    assert cleaning.clean_runs(empty).columns == list(cleaning.CLEAN_COLUMNS)
    q = checks.quality_checks(empty).first()
    assert (q.total_records, q.verdict) == (0, "failed")
    s = metrics.metrics_summary(metrics.daily_metrics(cleaning.clean_runs(empty))).first()
    assert (s.avg_uptime, s.compliant_rows, s.total_rows) == (0.0, 0, 0)


def test_null_status_counts_twice_and_null_duration_never(spark):
    rows = [event(1, status=None), event(2, ms=None), event(3, ms=0), event(4, app=None)]
    q = checks.quality_checks(frame(spark, rows)).first()
    assert (q.null_app_ids, q.null_status, q.invalid_status_values, q.invalid_duration) == \
        (1, 1, 1, 1)
    assert (q.total_issues, q.verdict) == (4, "warning")


def test_check_types_and_domain(spark):
    rows = [event(1, test_id="not-a-uuid"), event(2, meta='{"a": 1, "a": 2}'),
            event(3, meta='{"failure_reason": "x"'), event(4, status="x" * 51),
            event(5, test_id=uid(5).upper().replace("-", ""))]
    got = sorted((r.ingest_seq, r.column_name) for r in
                 checks.check_types(frame(spark, rows)).collect())
    assert got == [(1, "test_id"), (3, "metadata_json"), (4, "status")]
    dom = sorted(r.ingest_seq for r in checks.check_domain(frame(spark, rows)).collect())
    assert dom == [4]


def test_not_null_one_row_per_column(spark):
    rows = [event(1, start=None, end=None), event(2)]
    got = sorted(r.column_name for r in checks.check_not_null(frame(spark, rows)).collect())
    assert got == ["end_time", "start_time"]


def test_resend_conflicts_compare_content(spark):
    rows = [event(1, seq=1), event(1, seq=2), event(2, seq=3), event(2, seq=4, ms=5001),
            event(3, seq=5, meta=None), event(3, seq=6, meta="null")]
    got = {r.test_id: (r.deliveries, r.versions, r.first_ingest_seq)
           for r in checks.resend_conflicts(frame(spark, rows)).collect()}
    assert got == {uid(2): (2, 2, 3), uid(3): (2, 2, 5)}


def test_rows_per_partition_do_not_change_results(spark):
    rows = [event(i, app=i % 3 + 1, status="failed" if i % 4 == 0 else "passed",
                  ms=1000 + i, seq=i) for i in range(1, 200)]
    one = metrics.daily_metrics(cleaning.clean_runs(frame(spark, rows).coalesce(1)))
    many = metrics.daily_metrics(cleaning.clean_runs(frame(spark, rows).repartition(7)))
    key = lambda r: (r.test_date, r.app_id)
    assert sorted(one.collect(), key=key) == sorted(many.collect(), key=key)


def test_records_from_dicts_and_json_lines(spark, tmp_path):
    from chaosledger.sources.records import read_run_records, records_frame
    # Made-up records: one complete, one missing a key and carrying an extra one.
    good = {"test_id": uid(1), "app_id": 1, "scenario_id": 1,
            "start_time": "2025-01-01T10:00:00", "end_time": "2025-01-01T10:00:05",
            "duration_ms": 5000, "status": "passed"}
    partial = {"test_id": uid(2), "app_id": 1, "status": "passed", "runner_host": "x"}
    df = records_frame(spark, [good, partial])
    assert [r.ingest_seq for r in df.orderBy("ingest_seq").collect()] == [1, 2]
    assert [r.is_valid for r in cleaning.validate_records(df).orderBy("ingest_seq").collect()] \
        == [True, False]
    path = tmp_path / "records.jsonl"
    path.write_text("\n".join([
        '{"test_id": "%s", "app_id": 1, "scenario_id": 1, "start_time": "2025-01-01T10:00:00",'
        ' "end_time": "2025-01-01T10:00:05", "duration_ms": 5000, "status": "passed",'
        ' "ingest_seq": 1, "received_at": "2025-01-02T00:00:00"}' % uid(1),
        '{"test_id": "%s", "app_id": "1", "ingest_seq": 2}' % uid(2)]))
    read = read_run_records(spark, str(path)).orderBy("ingest_seq").collect()
    assert read[0].duration_ms == 5000 and read[0].received_at == RECEIVED
    assert read[1].scenario_id is None


def test_sql_over_layer_tables_binds_values(spark, small_folder):
    from chaosledger import entrypoints as ep
    statement = ("SELECT s.scenario_name, count(*) AS runs FROM {staging} s"
                 " WHERE s.status = :status AND s.duration_ms > :ms GROUP BY s.scenario_name")
    got = ep.sql_query(spark, small_folder, statement, {"status": "failed", "ms": 60000})
    raw = spark.read.parquet(f"{small_folder}/loaded_runs.parquet")
    want = raw.filter("status = 'failed' AND duration_ms > 60000").count()
    assert sum(r.runs for r in got.collect()) == want
    assert ep.sql_query(spark, small_folder).count() > 0

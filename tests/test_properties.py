"""Properties of cleaning and metrics over generated batches. The runs are
made up by Hypothesis for the tests."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chaosledger.functions.timestamps import format_wallclock
from chaosledger.operators import cleaning, metrics
from chaosledger.schemas import RUN_EVENTS

BASE = dt.datetime(2026, 9, 1)

record = st.fixed_dictionaries({
    "id": st.integers(0, 15),
    "app": st.one_of(st.none(), st.integers(-1, 4)),
    "minute": st.integers(0, 3 * 24 * 60),
    "ms": st.one_of(st.none(), st.integers(-5, 900_000)),
    "status": st.sampled_from(["passed", "failed", "PASSED", " failed", None]),
    "text": st.sampled_from(["iso", "space", "offset", "bad"]),
})


def _time(minute, kind):
    t = BASE + dt.timedelta(minutes=minute)
    return {"iso": t.isoformat(), "space": t.isoformat(sep=" "),
            "offset": t.isoformat() + "+02:00", "bad": "n/a"}[kind]


def _frame(spark, recs):
    rows = [(f"00000000-0000-4000-8000-{r['id']:012d}", r["app"], 1,
             _time(r["minute"], r["text"]), _time(r["minute"] + 1, "iso"), r["ms"], r["status"],
             None, None, i + 1, BASE) for i, r in enumerate(recs)]
    return spark.createDataFrame(rows, RUN_EVENTS)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, max_size=40), st.integers(1, 6))
def test_results_do_not_depend_on_partitioning(spark, recs, parts):
    events = _frame(spark, recs)
    one = metrics.daily_metrics(cleaning.clean_runs(events.coalesce(1)))
    many = metrics.daily_metrics(cleaning.clean_runs(events.repartition(parts)))
    assert _rows(one) == _rows(many)
    for r in one.collect():
        assert r.passed_tests + r.failed_tests == r.total_tests


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, max_size=40))
def test_cleaning_is_idempotent(spark, recs):
    clean = cleaning.clean_runs(_frame(spark, recs))
    again = cleaning.clean_runs(clean.select(
        "test_id", "app_id", "scenario_id", format_wallclock("start_time").alias("start_time"),
        format_wallclock("end_time").alias("end_time"), "duration_ms", "status",
        "error_message", "metadata_json", "ingest_seq", "received_at"))
    assert _rows(clean) == _rows(again)
    counts = cleaning.cleaning_counts(_frame(spark, recs)).first()
    assert counts.records_cleaned == clean.count()
    assert counts.records_in == len(recs)

"""Payload ingestion, JSON-typed metadata, and jobs whose results are
approximate, sampled, generated or learned, checked against brute force,
bounds or held-out data. Payload bodies here are made up for the tests."""

import datetime as dt
import json

import pandas as pd
from pyspark.sql import functions as F

from chaosledger import entrypoints as ep
from chaosledger.operators import analytics, cleaning
from chaosledger.schemas import RUN_EVENTS
from chaosledger.sources.generate import generate_runs
from chaosledger.sources.payloads import ingest_run_payloads, payload_type_errors
from chaosledger.sources.tables import read_table

RECEIVED = dt.datetime(2026, 9, 2, 0, 0)
GOOD = {"test_id": "00000000-0000-4000-8000-000000000001", "app_id": 1, "scenario_id": 2,
        "start_time": "2026-09-01T10:00:00", "end_time": "2026-09-01 10:05:00+00:00",
        "duration_ms": 300000, "status": "failed", "error_message": "made-up failure",
        "metadata": {"failure_reason": "made-up failure", "retry_count": 2}}


def body(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


def payloads(spark, bodies):
    rows = [(i + 1, RECEIVED, "injector-test", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "payload_id long, received_at timestamp_ntz,"
                                       " source string, body string")


def test_payload_reasons_in_order(spark):
    bodies = [
        body(),                                              # accepted
        body()[:40],                                         # cut off
        "[1, 2]",                                            # not an object
        body()[:-1] + ', "status": "passed"}',              # repeated key
        body(app_id=KeyError),                               # missing
        body(scenario_id=None),                              # null required
        body(app_id="12"),                                   # wrong type
        body(app_id=12.0),
        body(duration_ms=True),
        body(app_id=0),                                      # invalid value
        body(status="PASSED"),
        body(start_time="n/a"),
        body(runner_host="made-up-host"),                    # extra key ignored
        body(metadata={"failure_reason": 5, "retry_count": "2"}),
    ]
    result = ingest_run_payloads(payloads(spark, bodies))
    reasons = {r.payload_id: r.reason for r in result.quarantine.collect()}
    assert reasons == {2: "unparseable", 3: "unparseable", 4: "repeated_key",
                       5: "missing_field", 6: "missing_field", 7: "wrong_type",
                       8: "wrong_type", 9: "wrong_type", 10: "invalid_value",
                       11: "invalid_value", 12: "invalid_value"}
    accepted = {r.payload_id: r for r in result.accepted.collect()}
    assert sorted(accepted) == [1, 13, 14]
    first = accepted[1]
    assert (first.app_id, first.duration_ms, first.retry_count) == (1, 300000, 2)
    assert first.end_time == dt.datetime(2026, 9, 1, 10, 5)
    assert first.failure_reason == "made-up failure"
    assert (accepted[14].failure_reason, accepted[14].retry_count) == (None, None)
    errors = {(r.source, r.reason): r.rejected for r in
              payload_type_errors(payloads(spark, bodies)).collect()}
    assert errors[("injector-test", "wrong_type")] == 3


def test_payload_split_is_complete(spark, small_folder):
    p = read_table(spark, small_folder, "run_payloads")
    result = ingest_run_payloads(p)
    assert result.accepted.count() + result.quarantine.count() == p.count()


def test_failure_reason_types_and_last_repeated_key(spark):
    metas = ['{"failure_reason": "a", "retry_count": 1}',
             '{"failure_reason": "a", "failure_reason": "b", "retry_count": 1}',
             '{"failure_reason": "a", "retry_count": "1"}',
             '{"failure_reason": "a", "retry_count": 1.0}',
             '{"failure_reason": "a"', None]
    rows = [(f"00000000-0000-4000-8000-{i:012d}", 1, 1, "2026-09-01T10:00:00",
             "2026-09-01T10:10:00", 600000, "failed", None, m, i, RECEIVED)
            for i, m in enumerate(metas)]
    runs = cleaning.clean_runs(spark.createDataFrame(rows, RUN_EVENTS))
    got = {(r.failure_reason, r.retry_count): r.runs
           for r in analytics.failure_reason_counts(runs).collect()}
    assert got == {("a", 1): 1, ("b", 1): 1, ("a", None): 2, (None, None): 2}


def _brute_rank_ok(values, q, reported):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return bool(ranks) and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_quantiles_within_rank_bound(spark, small_folder):
    clean = cleaning.clean_runs(read_table(spark, small_folder, "run_events")).toPandas()
    got = ep.duration_quantiles(spark, small_folder).toPandas()
    failed = clean[clean.status == "failed"]
    for row in got.itertuples():
        values = failed[failed.scenario_id == row.scenario_id].duration_ms.tolist()
        assert row.failed_runs == len(values)
        for q, v in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
            assert _brute_rank_ok(values, q, v)
    lag = ep.ingestion_lag_quantiles(spark, small_folder).toPandas()
    clean["lag"] = (clean.received_at - clean.end_time).dt.total_seconds()
    clean["d"] = clean.start_time.dt.date
    for row in lag.itertuples():
        values = clean[clean.d == row.test_date].lag.tolist()
        assert row.runs == len(values)
        for q, v in ((0.5, row.p50_lag_s), (0.95, row.p95_lag_s), (0.99, row.p99_lag_s)):
            assert _brute_rank_ok(values, q, v)


def test_distinct_estimate_within_five_percent(spark, small_folder):
    events = read_table(spark, small_folder, "run_events").toPandas()
    events = events.dropna(subset=["app_id", "test_id"])
    exact = events.groupby("app_id").test_id.nunique()
    rows = events.groupby("app_id").size()
    for r in ep.approx_distinct_runs(spark, small_folder).collect():
        assert r.deliveries == rows[r.app_id]
        assert abs(r.distinct_runs_approx - exact[r.app_id]) <= 0.05 * exact[r.app_id]


def test_sample_is_reproducible_and_stratified(spark, small_folder):
    runs = cleaning.clean_runs(read_table(spark, small_folder, "run_events"))
    a = analytics.run_sample_for_review(runs.repartition(3), seed=5)
    b = analytics.run_sample_for_review(runs.coalesce(1), seed=5)
    ids_a = sorted(r.test_id for r in a.collect())
    assert ids_a == sorted(r.test_id for r in b.collect())
    assert len(ids_a) == len(set(ids_a))
    big = runs.unionByName(runs.withColumn("test_id", F.concat("test_id", F.lit("-b"))))
    for _ in range(3):
        big = big.unionByName(big.withColumn("test_id", F.concat("test_id", F.lit("x"))))
    sizes = {(r.status): r["count"] for r in big.groupBy("status").count().collect()}
    taken = {(r.status): r["count"] for r in
             analytics.run_sample_for_review(big, seed=5).groupBy("status").count().collect()}
    for status, fraction in (("failed", 0.1), ("passed", 0.01)):
        expected = fraction * sizes[status]
        if expected >= 100:
            assert abs(taken[status] - expected) <= 0.3 * expected


def test_generator_is_deterministic_and_follows_rules(spark, small_folder):
    apps = read_table(spark, small_folder, "apps")
    scen = read_table(spark, small_folder, "scenarios")
    day = dt.date(2026, 9, 1)
    g = generate_runs(spark, apps, scen, day, num_days=4, per_day=300, seed=3)
    again = generate_runs(spark, apps.repartition(5), scen, day, num_days=4, per_day=300, seed=3)
    rows = g.toPandas()
    assert len(rows) == 1200
    assert rows.test_id.is_unique and (rows.test_id == rows.test_id.str.lower()).all()
    assert sorted(r.test_id for r in again.collect()) == sorted(rows.test_id)
    per_day = rows.start_time.dt.date.value_counts()
    assert set(per_day.index) == {day - dt.timedelta(days=i) for i in range(4)}
    assert (per_day == 300).all()
    share = (rows.status == "failed").mean()
    assert 0.10 <= share <= 0.20
    passed = rows[rows.status == "passed"]
    assert passed.duration_ms.between(100, 5000).all()
    assert passed.error_message.isna().all() and passed.metadata_json.isna().all()
    failed = rows[rows.status == "failed"]
    assert failed.duration_ms.mean() > passed.duration_ms.mean()
    elapsed_ms = (failed.end_time - failed.start_time) // pd.Timedelta(milliseconds=1)
    assert (elapsed_ms == failed.duration_ms).all()
    app_ids = {r.app_id for r in apps.collect()}
    assert set(rows.app_id) <= app_ids
    meta = failed.metadata_json.map(json.loads)
    assert meta.map(lambda m: 1 <= m["retry_count"] <= 3).all()
    assert (meta.map(lambda m: m["failure_reason"]) == failed.error_message).all()


def test_risk_model_beats_base_rate_on_held_out_runs(spark, small_folder):
    scored = ep.failure_risk_model(spark, small_folder).toPandas()
    held = scored[scored.held_out]
    assert len(held) > 100
    y = (held.status == "failed").astype(float)
    train_rate = (scored[~scored.held_out].status == "failed").mean()
    import numpy as np
    p = held.p_fail.clip(1e-6, 1 - 1e-6)
    model_loss = -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()
    base_loss = -(y * np.log(train_rate) + (1 - y) * np.log(1 - train_rate)).mean()
    assert model_loss < base_loss
    assert pd.api.types.is_float_dtype(scored.p_fail)


def test_daily_risk_adds_up_runs(spark, small_folder):
    days = ep.failure_risk_daily(spark, small_folder).toPandas()
    clean = cleaning.clean_runs(read_table(spark, small_folder, "run_events")).toPandas()
    clean["d"] = clean.start_time.dt.date
    want = clean.groupby(["d", "app_id"]).size()
    got = days.set_index(["test_date", "app_id"]).runs
    assert len(got) == len(want)
    assert all(got[k] == v for k, v in want.items())
    assert (days.expected_failures >= 0).all() and (days.expected_failures <= days.runs).all()

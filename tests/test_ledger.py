"""Layers that last between calls, over history that is read in place."""

import datetime as dt
import os

from pyspark.sql import functions as F

from chaosledger import entrypoints as ep
from chaosledger.plans import loading
from chaosledger.plans.store import LayerStore, work_folder

FIRST, SECOND = dt.date(2026, 9, 1), dt.date(2026, 9, 2)


def _received_on(spark, folder, days):
    return (ep._t(spark, folder, "run_events").filter(F.to_date("received_at").isin(days))
            .select("ingest_seq").distinct().count())


def test_second_day_builds_on_the_first(spark, small_folder):
    ledger = work_folder(spark, "test-ledger")
    history = ep._t(spark, small_folder, "loaded_runs").count()
    ep.daily_run(spark, small_folder, FIRST, ledger)
    store = ep._initial_store(spark, small_folder, "unused", ledger)
    after_first = store.read("raw").count()
    assert history < after_first <= history + _received_on(spark, small_folder, [FIRST])
    ep.daily_run(spark, small_folder, SECOND, ledger)
    assert store.read("raw").count() > after_first
    assert store.read("raw").count() == store.read("staging").count()
    assert store.read("raw").select("test_id").distinct().count() == store.read("raw").count()
    # Only the two days' own rows were written.
    written = LayerStore(spark, ledger)
    assert written.count("raw") == store.count("raw") - history
    assert {r[0] for r in written.read("mart").select("metric_date").distinct().collect()} \
        <= {FIRST, SECOND}
    kept = ep._t(spark, small_folder, "metric_history").filter(
        ~F.col("metric_date").isin(FIRST, SECOND))
    now = store.read("mart").filter(~F.col("metric_date").isin(FIRST, SECOND))
    assert sorted(map(tuple, now.collect())) == sorted(map(tuple, kept.collect()))


def test_repeated_day_changes_nothing(spark, small_folder):
    ledger = work_folder(spark, "test-ledger")
    once = sorted(map(tuple, ep.daily_run(spark, small_folder, FIRST, ledger).collect()))
    again = sorted(map(tuple, ep.daily_run(spark, small_folder, FIRST, ledger).collect()))
    assert once and once == again


def test_emptied_layers_stay_empty_when_opened_again(spark, small_folder):
    ledger = work_folder(spark, "test-ledger")
    ep.truncate_layers(spark, small_folder, ledger).collect()
    store = ep._initial_store(spark, small_folder, "unused", ledger)
    assert [store.count(n) for n in ("raw", "staging", "mart")] == [0, 0, 0]
    assert os.path.exists(os.path.join(small_folder, "loaded_runs.parquet"))


def test_stream_quarantines_invalid_records(spark, small_folder):
    ledger = work_folder(spark, "test-ledger")
    ep.stream_dedup_raw(spark, small_folder, ledger)
    rejected = LayerStore(spark, ledger).read("quarantine")
    events = ep._t(spark, small_folder, "run_events")
    invalid = events.filter(~loading.is_valid_record()).select("ingest_seq").distinct().count()
    found = rejected.filter("reason = 'not a valid record'").select("ingest_seq").distinct()
    assert invalid and found.count() == invalid

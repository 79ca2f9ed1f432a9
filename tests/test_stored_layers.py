"""Tables that last between calls: the log of loaded days, keyed upserts, the
versions of applications, and side outputs. Rows are made up for the tests."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chaosledger import entrypoints as ep
from chaosledger.operators import dimensions
from chaosledger.plans import loading
from chaosledger.plans.store import LayerStore, work_folder
from chaosledger.plans.stored import StoredTable
from chaosledger.schemas import APP_CHANGES, APPS
from chaosledger.streaming import runs as streams
from tests.compare import assert_same, duckdb_over
from tests.test_layers import D1, D2, apps, ev, events, raw_ids, scenarios, store, uid


def content(df, *dropped):
    return sorted(map(str, df.drop(*dropped).collect()))


def test_log_of_loaded_days(spark, small_folder):
    """One call and several calls leave the same log and layers, and a call with
    nothing new changes nothing."""
    once, often = work_folder(spark, "once"), work_folder(spark, "often")
    log = ep.keep_layers_current(spark, small_folder, once)
    assert_same(log, duckdb_over(small_folder), loading.KEEP_LAYERS_CURRENT_SQL)
    days = sorted(r[0] for r in log.select("load_date").collect())
    for until in (days[3], days[len(days) // 2], None, None):
        again = ep.keep_layers_current(spark, small_folder, often, until)
        assert until is None or max(r[0] for r in again.select("load_date").collect()) == until
    assert content(again) == content(log)
    one, other = (ep._initial_store(spark, small_folder, "unused", x) for x in (once, often))
    for name in ("raw", "staging", "mart", "quarantine"):
        assert content(one.read(name), "metric_id", "created_at") == content(other.read(name), "metric_id", "created_at")


@pytest.mark.parametrize("stopped", ["stage_new_runs", "refresh_metrics"])
def test_stopped_day_is_loaded_again(spark, store, apps, scenarios, monkeypatch, stopped):
    batch = events(spark, [ev(1, D1, 1), ev(2, D1, 2, app=9), ev(3, D2, 3, start_day=D1), ev(1, D2, 4)])

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    load = lambda: loading.load_missing_days(store, batch, apps, scenarios, dt.datetime(2026, 9, 10))
    with monkeypatch.context() as m:
        m.setattr(loading, stopped, stop)
        with pytest.raises(RuntimeError):
            load()
    assert store.count("loads") == 0
    assert sorted(map(tuple, load().collect())) == [(D1, 2, 2, 1, 1, 0, 1), (D2, 2, 2, 0, 1, 1, 1)]
    assert store.count("staging") == 2 and store.read("mart").first().total_tests == 2


def test_stopped_append_can_be_repeated(spark, store, apps, scenarios):
    """A stop left one of three rows in raw; the same batch then loads whole,
    once. A batch that shares only some ids is still refused."""
    batch = [ev(i, D1, i) for i in (1, 2, 3)]
    loading.load_raw(store, events(spark, batch[:1]), apps, scenarios)
    assert loading.load_raw(store, events(spark, batch), apps, scenarios).rows_inserted == 3
    assert raw_ids(store) == [uid(1), uid(2), uid(3)]
    assert loading.load_raw(store, events(spark, batch), apps, scenarios).rows_inserted == 0
    assert loading.load_raw(store, events(spark, [ev(1, D1, 9, ms=7), ev(4, D1, 10)]), apps, scenarios).rows_inserted == 0


def test_upsert_is_whole_or_nothing(spark):
    schema = spark.createDataFrame([], "a int, b string, c string, n int").schema
    table = StoredTable(spark, work_folder(spark, "stored"), schema)
    assert table.read().count() == 0
    table.replace(spark.createDataFrame([(1, "x", "old", 1), (1, "y", "old", 2), (2, "x", "old", 3)], schema))
    before = content(table.read())
    rows = lambda *r: spark.createDataFrame(list(r), "a int, b string, c string")
    for bad in (rows((1, "x", "new"), (3, None, "new")), rows((1, "x", "new"), (1, "x", "newer"))):
        with pytest.raises(ValueError):
            table.upsert(bad, ["a", "b"])
        assert content(table.read()) == before
    with pytest.raises(ValueError):
        table.upsert(rows((1, "x", "new")).withColumn("other", F.lit(1)), ["a", "b"])
    reading = table.read()
    records = rows((1, "x", None), (3, "x", "new"))
    for _ in range(2):
        assert table.upsert(records, ["a", "b"], defaults={"n": 9}) == 2
        assert sorted(map(tuple, table.read().collect())) == [
            (1, "x", None, 1), (1, "y", "old", 2), (2, "x", "old", 3), (3, "x", "new", 9)]
    assert content(reading) == before
    table.upsert(rows((2, "x", "kept out"), (4, "x", "new")), ["a", "b"], update_columns=[])
    assert {r.c for r in table.read().filter("a in (2, 4)").collect()} == {"old", "new"}


def test_unfinished_versions_are_not_read(spark):
    schema = spark.createDataFrame([], "a int").schema
    table = StoredTable(spark, work_folder(spark, "stored"), schema)
    table.replace(spark.createDataFrame([(1,)], schema))
    spark.createDataFrame([(2,)], schema).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.path}/version=2")
    assert table.read().first().a == 1
    table.replace(spark.createDataFrame([(3,)], schema))
    assert [r.a for r in table.read().collect()] == [3]


def test_history_takes_late_changes_in_their_place(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    apps = spark.createDataFrame([(1, "A", 5, True, "t", None, None, None)], APPS)
    feed = [(1, 1, "A", 5, True, "t", day(1)),      # as before: no version
            (2, 1, "B", 5, True, None, day(3)), (3, 1, "B2", 5, True, None, day(3)),
            (4, 1, "A", 5, True, "t", day(5)), (5, 2, "N", 9, None, "u", day(2)),
            (6, 1, "C", None, True, "t", day(6)), (7, None, "D", 5, True, "t", day(6))]
    results = []
    for parts in ([feed], [feed[3:], feed[:3], feed[:3]]):
        root = work_folder(spark, "history")
        tables = [StoredTable(spark, f"{root}/{n}", s) for n, s in (("s", dimensions.SETTINGS), ("h", dimensions.HISTORY))]
        for part in parts:
            rejected = dimensions.update_history(*tables, apps, spark.createDataFrame(part, APP_CHANGES))
            assert [r.change_id for r in rejected.collect()] == ([6] if feed[5] in part else [])
        results.append(sorted((r.app_id, r.valid_from or day(1), r.valid_to, r.app_name) for r in tables[1].read().collect()))
    assert results[0] == results[1] == [
        (1, day(1), day(3), "A"), (1, day(3), day(5), "B2"), (1, day(5), None, "A"), (2, day(2), None, "N")]


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_application_history_matches_expected_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(ep.application_history(spark, folder), duckdb_over(folder), dimensions.APPLICATION_HISTORY_SQL)


def test_side_outputs_are_stored(spark, odd_folder):
    ledger = work_folder(spark, "outputs")
    con = duckdb_over(odd_folder)
    stored = lambda name: spark.read.parquet(f"{ledger}/{name}")
    accepted = ep.ingest_run_payloads(spark, odd_folder, ledger).count()
    rejected = stored("payload_quarantine")
    assert rejected.filter("reason IS NULL").count() == 0 < rejected.count()
    assert accepted + rejected.count() == con.execute("select count(*) from run_payloads").fetchone()[0]
    ep.transform_batch(spark, odd_folder, ledger)
    counts = stored("cleaning_counts").first()
    assert counts.records_in == con.execute("select count(*) from run_events").fetchone()[0]
    assert counts.records_in == counts.records_cleaned + counts.total_removed

    ep.upsert_records(spark, odd_folder, ledger=ledger)
    winners = con.execute("select count(distinct app_id) from app_changes").fetchone()[0]
    assert stored("apps_written").first().rows_written + stored("apps_quarantine").count() == winners
    ep.seed_dimensions(spark, odd_folder, ledger=ledger)
    ep.upsert_columns(spark, odd_folder, ledger=ledger)
    assert {r.run.split("-")[0] for r in stored("apps_written").collect()} == {
        "seed_dimensions", "upsert_records", "upsert_columns"}


@pytest.mark.parametrize("load", [loading.load_missing_days, streams.load_to_mart])
def test_a_load_saves_its_runs_once(spark, store, apps, scenarios, load):
    """Besides the layers, a load keeps one copy of the runs with their texts."""
    batch = events(spark, [ev(1, D1, 1), ev(2, D1, 2, app=9), ev(3, D2, 3, start_day=D1), ev(1, D2, 4)])
    load(store, batch, apps, scenarios, dt.datetime(2026, 9, 10))
    assert raw_ids(store) == [uid(1), uid(3)] and store.count("staging") == 2
    saved = [spark.read.parquet(str(p)) for p in Path(store.root.removeprefix("file:"), "_work").iterdir()]
    assert len([df for df in saved if "error_message" in df.columns]) == 1

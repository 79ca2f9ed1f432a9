"""Keyed writes of the layer store, on rows built here. Ids, names and
times are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chaosledger import entrypoints as ep
from chaosledger import schemas
from chaosledger.functions import json, keys, timestamps
from chaosledger.operators import dimensions
from chaosledger.plans import loading
from chaosledger.plans.store import LayerStore, work_folder
from chaosledger.schemas import MART, RUN_EVENTS
from chaosledger.sources import tables
from chaosledger.streaming import runs as streams

LOAD_TS = dt.datetime(2026, 9, 10, 0, 0)


def uid(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


@pytest.fixture
def store(spark):
    return LayerStore(spark, work_folder(spark, "test-layers"))


@pytest.fixture
def apps(spark):
    return spark.createDataFrame(
        [(1, "Alpha", 15, True, "Team A", None, LOAD_TS, LOAD_TS),
         (2, "Beta", 30, False, "Team B", None, LOAD_TS, LOAD_TS)],
        "app_id int, app_name string, rto_requirement_minutes int, is_critical boolean,"
        " owner_team string, description string, created_at timestamp_ntz,"
        " updated_at timestamp_ntz")


@pytest.fixture
def scenarios(spark):
    return spark.createDataFrame([(1, "Failover", None, "Database", LOAD_TS)],
                                 "scenario_id int, scenario_name string,"
                                 " scenario_description string, component_tested string,"
                                 " created_at timestamp_ntz")


def ev(n, day, seq, app=1, status="passed", ms=1000, start_day=None, test_id=None,
       hour=10):
    start = dt.datetime.combine(start_day or day, dt.time(hour, 0))
    end = start + dt.timedelta(milliseconds=ms)
    received = dt.datetime.combine(day, dt.time(hour, 30))
    return (test_id or uid(n), app, 1, start.isoformat(), end.isoformat(), ms, status, None,
            None, seq, received)


def events(spark, rows):
    return spark.createDataFrame(rows, RUN_EVENTS)


def raw_ids(store):
    return sorted(r.test_id for r in store.read("raw").collect())


D1, D2, D3 = dt.date(2026, 9, 1), dt.date(2026, 9, 2), dt.date(2026, 9, 3)


def test_rejected_batch_leaves_raw_unchanged(spark, store, apps, scenarios):
    loading.load_raw(store, events(spark, [ev(1, D1, 1)]), apps, scenarios)
    before = raw_ids(store)
    bad = events(spark, [ev(1, D2, 2), ev(2, D2, 3), ev(3, D2, 4, app=9)])
    result = loading.load_raw(store, bad, apps, scenarios)
    assert result.rows_inserted == 0
    reasons = sorted(r.reason for r in result.violations.collect())
    assert reasons == ["test_id already in raw", "unknown app_id"]
    assert raw_ids(store) == before


def test_clean_batch_is_stored_with_canonical_ids(spark, store, apps, scenarios):
    upper = uid(7).upper().replace("-", "")
    result = loading.load_raw(store, events(spark, [ev(7, D1, 1, test_id=upper)]), apps,
                              scenarios)
    assert result.rows_inserted == 1
    assert raw_ids(store) == [uid(7)]


def test_resumed_load_twice_changes_nothing(spark, store, apps, scenarios):
    batch = events(spark, [ev(1, D1, 1), ev(1, D1, 2, ms=5), ev(2, D1, 3, app=9),
                           ev(3, D1, 4, test_id="bad-id")])
    first = loading.load_raw_resume(store, batch, apps, scenarios)
    second = loading.load_raw_resume(store, batch, apps, scenarios)
    assert (first.rows_inserted, first.quarantined) == (1, 2)
    assert second.rows_inserted == 0
    assert raw_ids(store) == [uid(1)]
    assert store.read("raw").first().duration_ms == 1000


def _mart_measures(store):
    return sorted((r.app_id, r.metric_date, r.total_tests, r.passed_tests, r.failed_tests,
                   r.uptime_percentage, r.avg_duration_ms, r.mttr_minutes, r.rto_compliant)
                  for r in store.read("mart").collect())


def test_day_by_day_runs_equal_one_replay(spark, apps, scenarios):
    rows = [
        ev(1, D1, 1), ev(2, D1, 2, status="failed", ms=400000),
        ev(3, D1, 3, app=2, test_id="bad-id"),
        ev(4, D2, 4, start_day=D1),                     # arrives a day late
        ev(2, D2, 5, ms=7),                             # re-send of a loaded run
        ev(5, D2, 6, app=9),                            # unknown application: quarantined
        ev(5, D3, 7, start_day=D2),                     # its valid re-send the next day
        ev(6, D3, 8, app=2, status="failed", ms=90000),
        ev(6, D3, 9, app=2, ms=11),                     # same-day repeat: first wins
    ]
    batch = events(spark, rows)
    seed_raw = spark.createDataFrame([], "test_id string, app_id int, scenario_id int,"
                                     " start_time timestamp_ntz, end_time timestamp_ntz,"
                                     " duration_ms int, status string, error_message string,"
                                     " metadata_json string, created_at timestamp_ntz")
    mart = spark.createDataFrame([(1, 1, D1, 5, 5, 0, None, 1, None, True, LOAD_TS),
                                  (2, 2, dt.date(2026, 8, 1), 1, 1, 0, None, 1, None, True,
                                   LOAD_TS)], MART)
    daily = LayerStore(spark, work_folder(spark, "test-daily"))
    loading.initialize(daily, seed_raw, apps, scenarios, mart)
    for day in (D1, D2, D3):
        loading.daily_run(daily, batch, day, apps, scenarios, LOAD_TS)
    touched = [r.d for r in events(spark, rows).select(
        F.to_date(F.col("start_time").cast("timestamp_ntz")).alias("d")).distinct().collect()]
    loading.refresh_metrics(daily, touched, LOAD_TS)
    bulk = LayerStore(spark, work_folder(spark, "test-bulk"))
    loading.initialize(bulk, seed_raw, apps, scenarios, mart)
    loading.load_missing_days(bulk, batch, apps, scenarios, LOAD_TS)
    assert raw_ids(daily) == raw_ids(bulk) == [uid(1), uid(2), uid(4), uid(5), uid(6)]
    assert sorted(r.test_id for r in daily.read("staging").collect()) == raw_ids(bulk)
    assert _mart_measures(daily) == _mart_measures(bulk)
    by_key = {(r.app_id, r.metric_date): r for r in bulk.read("mart").collect()}
    assert by_key[(1, D1)].total_tests == 3 and by_key[(1, D1)].metric_id == 1
    assert by_key[(2, dt.date(2026, 8, 1))].total_tests == 1


def test_upsert_overwrites_with_null_and_keeps_ids(spark, store):
    old = spark.createDataFrame([(7, 1, D1, 4, 4, 0, None, 10, None, True, LOAD_TS)], MART)
    store.append("mart", old)
    fresh = spark.createDataFrame([(1, D1, 2, 1, 1, None, 20, None, None),
                                   (1, D2, 1, 1, 0, None, 30, None, True)],
                                  "app_id int, metric_date date, total_tests int,"
                                  " passed_tests int, failed_tests int,"
                                  " uptime_percentage decimal(5,2), avg_duration_ms int,"
                                  " mttr_minutes decimal(10,2), rto_compliant boolean")
    later = LOAD_TS + dt.timedelta(days=1)
    assert loading.upsert_mart(store, fresh, later) == 2
    rows = {r.metric_date: r for r in store.read("mart").collect()}
    assert (rows[D1].metric_id, rows[D1].created_at, rows[D1].rto_compliant) == (7, LOAD_TS, None)
    assert (rows[D1].total_tests, rows[D1].avg_duration_ms) == (2, 20)
    assert (rows[D2].metric_id, rows[D2].created_at) == (8, later)


def test_staged_names_are_frozen(spark, store, apps, scenarios):
    loading.load_raw_resume(store, events(spark, [ev(1, D1, 1)]), apps, scenarios)
    staged_at = dt.datetime.combine(D1, dt.time(23, 0))
    loading.populate_staging(store, D1, apps, scenarios, staged_at)
    renamed = apps.withColumn("app_name", F.concat("app_name", F.lit("-v2")))
    again = loading.populate_staging(store, D1, renamed, scenarios, staged_at)
    assert again.rows_staged == 1
    assert [r.app_name for r in store.read("staging").collect()] == ["Alpha"]


def test_numbering_has_no_gaps_over_many_partitions(spark):
    df = spark.range(100).withColumnRenamed("id", "k").repartition(4)
    numbered = {r.k: r.n for r in keys.sequence_ids(df, ["k"], 10, "n").collect()}
    assert numbered == {k: 11 + k for k in range(100)}


def test_truncation_empties_every_layer_in_either_overwrite_mode(spark, small_folder):
    for mode in ("dynamic", "static"):
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        try:
            counts = {r.layer: r.record_count for r in ep.truncate_layers(spark, small_folder).collect()}
        finally:
            spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
        assert (counts["raw"], counts["staging"], counts["mart"]) == (0, 0, 0)


@pytest.mark.parametrize("stopped", ["append", "stage_new_runs", "refresh_metrics"])
def test_replayed_micro_batch_finishes_all_layers(spark, small_folder, monkeypatch, stopped):
    """The first attempt stops at one of its writes; the replay must
    leave what one uninterrupted run leaves."""
    read = lambda name: tables.read_table(spark, small_folder, name)
    events, apps, scenarios = read("run_events").limit(150).checkpoint(), read("apps"), read("scenarios")
    at = dt.datetime(2026, 12, 1)

    def counts(store):
        return [store.count(n) for n in ("raw", "staging", "mart", "quarantine")]

    def load(store):
        streams.load_to_mart(store, events, apps, scenarios, at)

    whole, broken = (LayerStore(spark, work_folder(spark, n)) for n in ("whole", "broken"))
    load(whole)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        if stopped == "append":
            append = LayerStore.append
            m.setattr(LayerStore, "append", lambda self, name, df: (
                append(self, name, df), stop() if name == "raw" else None))
        else:
            m.setattr(loading, stopped, stop)
        with pytest.raises(RuntimeError):
            load(broken)
    load(broken)
    assert counts(broken) == counts(whole)
    load(broken)
    assert counts(broken) == counts(whole)


def test_rejected_rename_keeps_its_old_name_taken(spark):
    """1 wants the name of 2 and is refused, so 3 can't take the name of 1.
    4 and 5 swap names, which leaves no two alike. 6 is new and brings a name
    that 5 now has."""
    apps = spark.createDataFrame(
        [(i, n, 5, True, "t", None, None, None) for i, n in enumerate("ABCDE", 1)], schemas.APPS)
    changes = spark.createDataFrame(
        [(i, a, n, 9, True, "u", dt.datetime(2026, 1, i)) for i, (a, n) in enumerate(
            [(1, "B"), (3, "A"), (4, "E"), (5, "D"), (6, "D")], 1)], schemas.APP_CHANGES)
    got = dimensions.upsert_records(apps, changes, dt.datetime(2026, 2, 1))
    names = {r.app_id: r.app_name for r in got.table.collect()}
    assert len(set(names.values())) == len(names)
    assert names[1] == "A" and names[2] == "B" and names[3] == "C"
    columns = dimensions.upsert_columns(apps, changes, dt.datetime(2026, 2, 1)).table.collect()
    assert {r.app_id: r.rto_requirement_minutes for r in columns} == {1: 9, 2: 5, 3: 9, 4: 9, 5: 9}


def test_json_text_ends_with_its_value(spark):
    texts = {'{"a":1}': True, '{"a":1} x': False, '{"a":1}{"b":2}': False, "1, 2": False,
             '1, "y": 2': False, "null": True, " [1] ": True, "": False, '{"a":1,"a":2}': True}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    with json.duplicate_keys_last_wins(spark):
        found = {r.t: r.ok for r in df.select("t", json.is_json_text("t").alias("ok")).collect()}
    assert found == texts


def test_rendered_times_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        row = spark.sql("select timestamp_ntz'2026-03-29 02:30:00.5' t").select(
            timestamps.format_wallclock("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == "2026-03-29T02:30:00.500000"

def test_stream_restart_loads_nothing_twice(spark, store, apps, scenarios, tmp_path):
    folder = tmp_path / "arrivals"
    events(spark, [ev(1, D1, 1), ev(2, D1, 2)]).write.parquet(str(folder / "a"))
    def source():
        return streams.read_run_stream(spark, str(folder / "*"))
    checkpoint = store.path("_stream")
    streams.stream_dedup_raw(store, source(), apps, scenarios, checkpoint)
    events(spark, [ev(2, D2, 3, ms=5), ev(3, D2, 4)]).write.parquet(str(folder / "b"))
    streams.stream_dedup_raw(store, source(), apps, scenarios, checkpoint)
    assert raw_ids(store) == [uid(1), uid(2), uid(3)]
    streams.stream_dedup_raw(store, source(), apps, scenarios, store.path("_stream_lost"))
    assert raw_ids(store) == [uid(1), uid(2), uid(3)]
    assert store.read("raw").filter(F.col("test_id") == uid(2)).first().duration_ms == 1000


def test_day_without_runs_writes_nothing(spark, store, apps, scenarios):
    old = spark.createDataFrame([(3, 1, D1, 4, 4, 0, None, 10, None, True, LOAD_TS)], MART)
    store.append("mart", old)
    assert loading.refresh_metrics(store, [D2], LOAD_TS) == 0
    assert store.read("journal").count() == 0
    result = loading.daily_run(store, events(spark, []), D2, apps, scenarios, LOAD_TS)
    assert (result.rows_loaded, result.rows_staged, result.rows_upserted) == (0, 0, 0)
    assert result.quality["verdict"] == "failed"
    assert [(r.metric_id, r.total_tests) for r in store.read("mart").collect()] == [(3, 4)]


def test_streamed_quality_counts_accumulate_across_batches(spark, store, tmp_path):
    folder = tmp_path / "arrivals"
    events(spark, [ev(1, D1, 1), ev(2, D1, 2, status=None)]).write.parquet(str(folder / "a"))
    target, checkpoint = store.path("counts"), store.path("_counts_stream")

    def source():
        return streams.read_run_stream(spark, str(folder / "*"))
    streams.stream_quality_counts(source(), target, checkpoint)
    events(spark, [ev(3, D1, 3, ms=0), ev(4, D2, 4, app=None)]).write.parquet(str(folder / "b"))
    streams.stream_quality_counts(source(), target, checkpoint)
    got = {r.received_date: (r.total_records, r.null_app_ids, r.null_status,
                             r.invalid_status_values, r.invalid_duration)
           for r in spark.read.parquet(target).collect()}
    assert got == {D1: (3, 0, 1, 1, 1), D2: (1, 1, 0, 0, 0)}


def test_streamed_mart_matches_final_staging(spark, apps, scenarios, tmp_path):
    from chaosledger.operators.metrics import daily_metrics, project_metrics
    store = LayerStore(spark, work_folder(spark, "test-stream-mart"))
    mart = spark.createDataFrame([(1, 1, D1, 9, 9, 0, None, 1, None, True, LOAD_TS)], MART)
    loading.initialize(store, spark.createDataFrame([], store.read("raw").schema), apps,
                       scenarios, mart)
    folder = tmp_path / "arrivals"
    events(spark, [ev(1, D1, 1), ev(2, D1, 2, status="failed", ms=400000)]).write.parquet(
        str(folder / "a"))
    events(spark, [ev(3, D2, 3, start_day=D1), ev(4, D2, 4, app=2)]).write.parquet(
        str(folder / "b"))
    source = streams.read_run_stream(spark, str(folder / "*"))
    streams.stream_runs_to_mart(store, source, apps, scenarios, store.path("_stream"), LOAD_TS)
    want = project_metrics(daily_metrics(store.read("staging")))
    key = ["app_id", "metric_date"]
    cols = ["total_tests", "passed_tests", "failed_tests", "uptime_percentage",
            "avg_duration_ms", "mttr_minutes", "rto_compliant"]
    got = store.read("mart").join(want.select(*key), key, "left_semi")
    assert sorted(tuple(r) for r in got.select(*key, *cols).collect()) == \
        sorted(tuple(r) for r in want.select(*key, *cols).collect())
    by_key = {(r.app_id, r.metric_date): r for r in store.read("mart").collect()}
    assert by_key[(1, D1)].metric_id == 1 and by_key[(1, D1)].total_tests == 3


def test_upsert_refuses_a_repeated_key(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    batch = spark.createDataFrame([(2, "b"), (2, "c")], "k int, v string")
    with pytest.raises(ValueError):
        keys.upsert(target, batch, ["k"], ["v"])
    ok = keys.upsert(target, batch.limit(1), ["k"], ["v"])
    assert sorted(tuple(r) for r in ok.collect()) == [(1, "a"), (2, "b")]

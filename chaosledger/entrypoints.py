"""Jobs over a folder of ledger tables, one function per job.

Each function takes a SparkSession and the folder holding the tables
(`run_events.parquet`, `loaded_runs.parquet`, ...) and returns a DataFrame.
Parameters that stand for "today" default to a date derived from the data,
so results are reproducible. Jobs that reject rows or count their work write
both as tables below `ledger`, a folder to name if they are to be read.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaosledger.functions import timestamps
from chaosledger.operators import (analytics, checks, cleaning, dimensions, families, metrics, outages, periods,
                                   recovery, reports, risk, staging)
from chaosledger.plans import catalog, loading
from chaosledger.plans import sql as plan_sql
from chaosledger.plans import store as store_mod
from chaosledger.plans.stored import StoredTable
from chaosledger.sources import generate, payloads, tables
from chaosledger.sources.tables import read_table
from chaosledger.streaming import runs as streams
from chaosledger.streaming.incidents import IncidentList


def _t(spark, folder, name) -> DataFrame:
    return read_table(spark, folder, name)


def _clean(spark, folder) -> DataFrame:
    return cleaning.clean_runs(_t(spark, folder, "run_events"))


def _load_ts(spark, folder) -> dt.datetime:
    """Load time used when none is given: just after the newest arrival."""
    latest = _t(spark, folder, "run_events").agg(F.max("received_at")).first()[0]
    return latest or dt.datetime(1970, 1, 1)


# Cleaning -----------------------------------------------------------------

def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.validate_records(_t(spark, folder, "run_events"))


def filter_valid(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.filter_valid(_t(spark, folder, "run_events"))


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.parse_timestamps(_t(spark, folder, "run_events"))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedup_keep_first(_t(spark, folder, "run_events"))


def clean_runs(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def enrich_runs(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.enrich(_clean(spark, folder))


def format_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.format_timestamps(_t(spark, folder, "run_events"))


def project_raw(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.project_raw(_clean(spark, folder))


def apply_defaults(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    load_ts = load_ts or _load_ts(spark, folder)
    raw = cleaning.project_raw(_clean(spark, folder))
    return cleaning.apply_defaults(raw, {"created_at": F.lit(load_ts).cast("timestamp_ntz")})


def transform_batch(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """The transformed batch; its cleaning counts go to `cleaning_counts`."""
    batch = cleaning.transform_batch(_t(spark, folder, "run_events"))
    store_mod.keep_outputs(spark, "transform_batch", ledger, {"cleaning_counts": batch.counts})
    return batch.runs


def cleaning_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cleaning_counts(_t(spark, folder, "run_events"))


# Metrics ------------------------------------------------------------------

def daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.daily_metrics(_clean(spark, folder))


def project_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.project_metrics(metrics.daily_metrics(_clean(spark, folder)))


def metrics_summary(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.metrics_summary(metrics.daily_metrics(_clean(spark, folder)))


# Checks -------------------------------------------------------------------

def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    return checks.quality_checks(_t(spark, folder, "run_events"))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_not_null(_t(spark, folder, "run_events"))


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_domain(_t(spark, folder, "run_events"))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique(_t(spark, folder, "run_events"), _t(spark, folder, "loaded_runs"))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_foreign_keys(_t(spark, folder, "run_events"), _t(spark, folder, "apps"),
                                     _t(spark, folder, "scenarios"))


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_types(_t(spark, folder, "run_events"))


def resend_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return checks.resend_conflicts(_t(spark, folder, "run_events"))


# Reports over the mart ----------------------------------------------------

def _mart(spark, folder) -> DataFrame:
    return _t(spark, folder, "metric_history")


def report_daily_uptime(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_daily_uptime(_mart(spark, folder), _t(spark, folder, "apps"))


def report_rto_compliance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_rto_compliance(_mart(spark, folder), _t(spark, folder, "apps"))


def report_scenario_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_scenario_stats(_t(spark, folder, "loaded_runs"),
                                         _t(spark, folder, "scenarios"))


def report_weekly_trend(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    mart = _mart(spark, folder)
    return reports.report_weekly_trend(mart, as_of or reports.default_as_of(mart))


def avg_mttr_by_app(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_mttr_by_app(_mart(spark, folder))


def recent_rto_status(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    mart = _mart(spark, folder)
    return reports.recent_rto_status(mart, as_of or reports.default_as_of(mart))


def uptime_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.uptime_history(_mart(spark, folder))


def latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_metrics(_mart(spark, folder))


def recent_failures(spark: SparkSession, folder: str) -> DataFrame:
    return reports.recent_failures(_t(spark, folder, "loaded_runs"),
                                   _t(spark, folder, "scenarios"))


def team_compliance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.team_compliance(_mart(spark, folder), _t(spark, folder, "apps"))


def rolling_uptime_7d(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_uptime_7d(_mart(spark, folder))


def compliance_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.compliance_streaks(_mart(spark, folder))


def monthly_uptime_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_uptime_rollup(_mart(spark, folder))


# Analyses of clean runs ---------------------------------------------------

def rto_breach_runs(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rto_breach_runs(_clean(spark, folder), _t(spark, folder, "apps"))


def app_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.app_scorecard(_clean(spark, folder), _t(spark, folder, "apps"))


def scenario_app_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.scenario_app_matrix(_clean(spark, folder))


def hourly_failure_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hourly_failure_profile(_clean(spark, folder))


def failure_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.failure_reason_counts(_clean(spark, folder))


def critical_failures_daily(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.critical_failures_daily(_clean(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.late_arrivals(_clean(spark, folder))


def slowest_recoveries(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.slowest_recoveries(_clean(spark, folder))


def ingestion_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ingestion_lag_quantiles(_clean(spark, folder))


def duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.duration_quantiles(_clean(spark, folder))


def approx_distinct_runs(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_runs(_t(spark, folder, "run_events"))


def run_sample_for_review(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    return analytics.run_sample_for_review(_clean(spark, folder), seed=seed)


# Recovery -----------------------------------------------------------------

def mttr_trend_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.mttr_trend_weekly(_clean(spark, folder))


def scenario_rto_risk(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.scenario_rto_risk(_clean(spark, folder), _t(spark, folder, "apps"),
                                      _t(spark, folder, "scenarios"))


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.correction_impact(_t(spark, folder, "run_events"))


def downtime_daily(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.downtime_daily(_clean(spark, folder))


def peak_outages(spark: SparkSession, folder: str) -> DataFrame:
    return outages.peak_outages(_clean(spark, folder))


def joint_outages(spark: SparkSession, folder: str) -> DataFrame:
    return outages.joint_outages(_clean(spark, folder))


def failure_rate_periods(spark: SparkSession, folder: str) -> DataFrame:
    return periods.failure_rate_periods(_mart(spark, folder))


def test_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.test_coverage_gaps(_clean(spark, folder), _t(spark, folder, "apps"),
                                        _t(spark, folder, "scenarios"))


def rto_breaches_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.rto_breaches_by_period(_clean(spark, folder), _t(spark, folder, "apps"),
                                           _t(spark, folder, "app_changes"))


# Dimensions ---------------------------------------------------------------

def _feed_time(spark, folder) -> dt.datetime:
    """Load time used when none is given: the newest change in the feed."""
    return _t(spark, folder, "app_changes").agg(F.max("changed_at")).first()[0]


def _update_apps(spark, folder, change, load_ts, ledger) -> DataFrame:
    """Applications after a change; rejected rows go to `apps_quarantine` and
    the number of written ones to `apps_written`."""
    done = change(_t(spark, folder, "apps"), _t(spark, folder, "app_changes"), load_ts or _feed_time(spark, folder))
    store_mod.keep_outputs(spark, change.__name__, ledger, {
        "apps_quarantine": done.quarantine,
        "apps_written": done.rows_written.toDF("rows_written")})
    return done.table


def seed_dimensions(spark: SparkSession, folder: str, load_ts=None, ledger: str | None = None) -> DataFrame:
    return _update_apps(spark, folder, dimensions.seed_dimensions, load_ts, ledger)


def upsert_records(spark: SparkSession, folder: str, load_ts=None, ledger: str | None = None) -> DataFrame:
    return _update_apps(spark, folder, dimensions.upsert_records, load_ts, ledger)


def upsert_columns(spark: SparkSession, folder: str, load_ts=None, ledger: str | None = None) -> DataFrame:
    return _update_apps(spark, folder, dimensions.upsert_columns, load_ts, ledger)


def application_history(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """The stored versions of every application after the feed's changes;
    rejected ones go to `apps_quarantine`."""
    root = ledger or store_mod.work_folder(spark, "application_history")
    settings = StoredTable(spark, f"{root}/application_settings", dimensions.SETTINGS)
    history = StoredTable(spark, f"{root}/application_history", dimensions.HISTORY)
    rejected = dimensions.update_history(settings, history, _t(spark, folder, "apps"), _t(spark, folder, "app_changes"))
    store_mod.keep_outputs(spark, "application_history", root, {"apps_quarantine": rejected})
    return history.read()


def stale_staged_names(spark: SparkSession, folder: str) -> DataFrame:
    apps = _t(spark, folder, "apps")
    current = dimensions.upsert_records(apps, _t(spark, folder, "app_changes"),
                                        _feed_time(spark, folder)).table
    return dimensions.stale_staged_names(_t(spark, folder, "loaded_runs"), apps, current)


# Layers -------------------------------------------------------------------

# Jobs that write layers take `ledger`, the folder of a lasting store that a
# later call continues; without it each call has a new store of its own.
# The folder's tables are the history either store starts from, read in place.

def _store(spark, name, ledger=None, given=None):
    return store_mod.LayerStore(spark, ledger or store_mod.work_folder(spark, name), given)


def _initial_store(spark, folder, name, ledger=None):
    """A layer store over raw = loaded_runs, staging = loaded_runs with
    names, mart = metric_history."""
    raw = _t(spark, folder, "loaded_runs")
    named = staging.stage_enrich(raw, _t(spark, folder, "apps"), _t(spark, folder, "scenarios"))
    return _store(spark, name, ledger, {
        "raw": raw, "staging": named, "mart": _t(spark, folder, "metric_history")})


def _latest_day(df: DataFrame, c: str) -> dt.date:
    return df.agg(F.max(F.to_date(c))).first()[0]


def stage_enrich(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_enrich(_t(spark, folder, "loaded_runs"), _t(spark, folder, "apps"),
                        _t(spark, folder, "scenarios"))


def unmapped_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    runs = cleaning.project_raw(_clean(spark, folder)).withColumn(
        "created_at", F.lit(None).cast("timestamp_ntz"))
    staged = staging.stage_enrich(runs, _t(spark, folder, "apps"), _t(spark, folder, "scenarios"))
    return checks.unmapped_dimensions(staged)


def slice_by_ingest_date(spark: SparkSession, folder: str, day=None) -> DataFrame:
    raw = _t(spark, folder, "loaded_runs")
    day = day or _latest_day(raw, "created_at")
    start = F.lit(day).cast("timestamp_ntz")
    return raw.filter((F.col("created_at") >= start)
                      & (F.col("created_at") < start + F.expr("INTERVAL 1 DAY")))


def slice_by_event_date(spark: SparkSession, folder: str, day=None) -> DataFrame:
    raw = _t(spark, folder, "loaded_runs")
    day = day or _latest_day(raw, "start_time")
    start = F.lit(day).cast("timestamp_ntz")
    return (raw.filter((F.col("start_time") >= start)
                       & (F.col("start_time") < start + F.expr("INTERVAL 1 DAY")))
            .select("test_id", "app_id", "scenario_id", "start_time", "end_time", "duration_ms",
                    "status"))


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    raw = _t(spark, folder, "loaded_runs")
    return loading.layer_counts(raw, raw, _t(spark, folder, "metric_history"))


def truncate_layers(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    store = _initial_store(spark, folder, "truncate_layers", ledger)
    loading.truncate_layers(store)
    return loading.layer_counts(store.read("raw"), store.read("staging"),
                                store.read("mart")).unionByName(
        _t(spark, folder, "apps").agg(F.count(F.lit(1)).alias("record_count"))
        .select(F.lit("applications").alias("layer"), "record_count")).unionByName(
        _t(spark, folder, "scenarios").agg(F.count(F.lit(1)).alias("record_count"))
        .select(F.lit("scenarios").alias("layer"), "record_count"))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return loading.mart_reconciliation(_t(spark, folder, "loaded_runs"),
                                       _t(spark, folder, "metric_history"))


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    fresh = metrics.project_metrics(metrics.daily_metrics(_t(spark, folder, "loaded_runs")))
    return loading.assign_metric_ids(fresh, _t(spark, folder, "metric_history"))


def load_raw(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    store = _store(spark, "load_raw", ledger, {"raw": _t(spark, folder, "loaded_runs")})
    loading.load_raw(store, _t(spark, folder, "run_events"), _t(spark, folder, "apps"),
                     _t(spark, folder, "scenarios"))
    return store.read("raw")


def load_raw_resume(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    store = _store(spark, "load_raw_resume", ledger, {"raw": _t(spark, folder, "loaded_runs")})
    loading.load_raw_resume(store, _t(spark, folder, "run_events"), _t(spark, folder, "apps"),
                            _t(spark, folder, "scenarios"))
    return store.read("raw")


def populate_staging(spark: SparkSession, folder: str, day=None) -> DataFrame:
    raw = _t(spark, folder, "loaded_runs")
    day = day or _latest_day(raw, "created_at")
    store = _store(spark, "populate_staging", given={"raw": raw})
    staged_at = dt.datetime.combine(day, dt.time(23, 59, 59))
    loading.populate_staging(store, day, _t(spark, folder, "apps"),
                             _t(spark, folder, "scenarios"), staged_at)
    return store.read("staging")


def refresh_metrics(spark: SparkSession, folder: str, dates=None) -> DataFrame:
    raw = _t(spark, folder, "loaded_runs")
    store = _store(spark, "refresh_metrics", given={"mart": _t(spark, folder, "metric_history")})
    if dates is None:
        dates = raw.select(F.to_date("start_time").alias("d")).distinct()
    loaded_at = raw.agg(F.max("created_at")).first()[0]
    loading.refresh_metrics(store, dates, loaded_at, staged=raw)
    return store.read("mart")


def _run_day(spark, folder, events) -> dt.date:
    """The day a daily run covers when none is given: the newest start date
    among valid incoming runs."""
    valid = cleaning.filter_valid(events)
    return valid.agg(F.max(F.to_date(timestamps.parse_wallclock("start_time")))).first()[0]


def daily_run(spark: SparkSession, folder: str, day=None, ledger: str | None = None) -> DataFrame:
    events = _t(spark, folder, "run_events")
    day = day or _run_day(spark, folder, events)
    store = _initial_store(spark, folder, "daily_run", ledger)
    loading.daily_run(store, events, day, _t(spark, folder, "apps"),
                      _t(spark, folder, "scenarios"), _load_ts(spark, folder))
    return store.read_days("mart", [day]).filter(F.col("metric_date") == F.lit(day))


def backfill_layers(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """The mart after all arrival days; the store's `loads` has each day's counts."""
    store = _initial_store(spark, folder, "backfill_layers", ledger)
    loading.load_missing_days(store, _t(spark, folder, "run_events"), _t(spark, folder, "apps"),
                              _t(spark, folder, "scenarios"), _load_ts(spark, folder))
    return store.read("mart")


def keep_layers_current(spark: SparkSession, folder: str, ledger: str | None = None,
                        until: dt.date | None = None) -> DataFrame:
    """Load the arrival days that the ledger lacks, up to `until` if given,
    and return its log: one row per loaded day. Later sessions continue the
    ledger by naming its folder again."""
    store = _initial_store(spark, folder, "keep_layers_current", ledger)
    return loading.load_missing_days(store, _t(spark, folder, "run_events"), _t(spark, folder, "apps"),
                                     _t(spark, folder, "scenarios"), _load_ts(spark, folder), until)


def sql_query(spark: SparkSession, folder: str, statement: str | None = None,
              args: dict | None = None) -> DataFrame:
    raw, apps, scenarios = (_t(spark, folder, "loaded_runs"), _t(spark, folder, "apps"),
                            _t(spark, folder, "scenarios"))
    views = {
        "raw": raw,
        "staging": staging.stage_enrich(raw, apps, scenarios),
        "mart": _t(spark, folder, "metric_history"),
        "apps": apps,
        "scenarios": scenarios,
    }
    return plan_sql.run_sql(spark, views, statement, args)


# Streams ------------------------------------------------------------------

def _events_path(folder):
    return tables.table_path(folder, "run_events")


def stream_dedup_raw(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    store = _store(spark, "stream_dedup_raw", ledger, {"raw": _t(spark, folder, "loaded_runs")})
    source = streams.read_run_stream(spark, _events_path(folder))
    streams.stream_dedup_raw(store, source, _t(spark, folder, "apps"),
                          _t(spark, folder, "scenarios"), store.path("_stream"))
    return store.read("raw")


def stream_runs_to_mart(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    store = _initial_store(spark, folder, "stream_runs_to_mart", ledger)
    source = streams.read_run_stream(spark, _events_path(folder))
    streams.stream_runs_to_mart(store, source, _t(spark, folder, "apps"),
                             _t(spark, folder, "scenarios"), store.path("_stream"),
                             _load_ts(spark, folder))
    return store.read("mart")


def stream_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = store_mod.work_folder(spark, "stream_quality_counts")
    source = streams.read_run_stream(spark, _events_path(folder))
    streams.stream_quality_counts(source, f"{root}/counts", f"{root}/_stream")
    counts = spark.read.parquet(f"{root}/counts")
    return counts.select("received_date", *streams.COUNT_COLUMNS)


def live_incidents(spark: SparkSession, folder: str, ledger: str | None = None, min_failures: int = 3) -> DataFrame:
    """Applications that fail several runs in a row, from a stream of runs.
    Later calls with the same ledger take in only what has arrived since."""
    found = IncidentList(spark, ledger or store_mod.work_folder(spark, "live_incidents"), min_failures)
    found.follow(streams.read_run_stream(spark, _events_path(folder)))
    return found.read()


# Payloads, generation and models -------------------------------------------

def ingest_run_payloads(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Accepted runs; rejected payloads go to `payload_quarantine` with a reason."""
    done = payloads.ingest_run_payloads(_t(spark, folder, "run_payloads"))
    store_mod.keep_outputs(spark, "ingest_run_payloads", ledger, {"payload_quarantine": done.quarantine})
    return done.accepted


def payload_type_errors(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.payload_type_errors(_t(spark, folder, "run_payloads"))


def generate_runs(spark: SparkSession, folder: str, as_of=None, num_days: int = 7,
                  per_day: int = 50, seed: int = 0) -> DataFrame:
    """Synthetic runs over the folder's applications and scenarios."""
    apps = _t(spark, folder, "apps")
    as_of = as_of or _latest_day(apps, "created_at")
    return generate.generate_runs(spark, apps, _t(spark, folder, "scenarios"), as_of, num_days,
                                  per_day, seed)


def failure_risk_model(spark: SparkSession, folder: str, seed: int = 11) -> DataFrame:
    return risk.failure_risk_model(_clean(spark, folder), seed)


# Catalog ------------------------------------------------------------------

def _history_files(folder) -> dict:
    """The folder's files that SQL users read as layers and dimensions."""
    return {name: tables.table_path(folder, file) for name, file in (
        ("raw", "loaded_runs"), ("mart", "metric_history"), ("apps", "apps"), ("scenarios", "scenarios"))}


def create_tables(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """The folder's history and the layers of a new store, registered in a
    catalog namespace with comments: one row per table with its comment and
    row count."""
    store = _store(spark, "create_tables")
    database = database or catalog.namespace_for(store)
    parts = []
    for qualified in catalog.create_tables(spark, store, database, _history_files(folder)):
        name = qualified.split(".")[-1]
        parts.append(spark.table(qualified).agg(F.count(F.lit(1)).alias("record_count"))
                     .select(F.lit(name).alias("table_name"),
                             F.lit(catalog.TABLE_COMMENTS[name]).alias("comment"),
                             "record_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sql_insert_select(spark: SparkSession, folder: str, day=None,
                      database: str | None = None) -> DataFrame:
    """Stage one ingestion day through a parameterised INSERT ... SELECT over
    catalog tables (raw = loaded_runs, staging empty); returns staging."""
    raw = _t(spark, folder, "loaded_runs")
    day = day or _latest_day(raw, "created_at")
    store = _store(spark, "sql_insert_select")
    database = database or catalog.namespace_for(store)
    catalog.create_tables(spark, store, database, _history_files(folder))
    staged_at = dt.datetime.combine(day, dt.time(23, 59, 59))
    catalog.execute(spark, catalog.STAGE_DAY_INSERT.format(db=database),
                    {"day": day, "staged_at": staged_at})
    spark.sql(f"REFRESH TABLE {database}.staging")
    return store.read("staging")


# Added reports ---------------------------------------------------------------

def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What the resumable loader would quarantine from run_events, per
    arrival date and reason."""
    flagged = loading.flag_batch(_t(spark, folder, "run_events"), _t(spark, folder, "apps"),
                         _t(spark, folder, "scenarios"))
    return checks.quarantine_summary(flagged)


def failure_risk_daily(spark: SparkSession, folder: str, seed: int = 11) -> DataFrame:
    """Per start date and application, failures expected by the risk model
    next to those seen, with a z-score flagging unusual days."""
    return risk.daily_risk(risk.failure_risk_model(_clean(spark, folder), seed))


def rto_breach_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rto_breach_summary(_clean(spark, folder), _t(spark, folder, "apps"))


def error_families(spark: SparkSession, folder: str, min_shared: float = 0.7) -> DataFrame:
    """Which kinds of error cost most recovery time."""
    return families.error_families(_clean(spark, folder), min_shared)

"""Loading runs through the raw, staging and mart layers.

Every write is keyed: raw and staging insert only test ids they lack, and
the mart is upserted on (app_id, metric_date) by rewriting the dates it
touches. So each step can be rerun after a stop and leaves the state one
uninterrupted run would leave; only load timestamps and new surrogate ids
may differ.
"""

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaosledger.functions import duckdb_sql as dsql
from chaosledger.functions.ids import canonical_uuid, is_uuid
from chaosledger.functions.keys import keys_present, max_or_zero, sequence_ids, upsert
from chaosledger.functions.timestamps import parse_wallclock
from chaosledger.operators.checks import quality_checks
from chaosledger.operators.cleaning import (CLEAN_RUNS_SQL, IS_VALID_SQL, clean_runs,
                                            duckdb_wallclock, is_valid_record)
from chaosledger.operators.metrics import (daily_metrics, daily_metrics_sql, project_metrics,
                                           project_metrics_sql)
from chaosledger.operators.staging import known_ids, stage_enrich
from chaosledger.plans.store import LayerStore
from chaosledger.schemas import LOADS, MART_COLUMNS, MART_MEASURES, RAW_COLUMNS, RAW_TABLE_COLUMNS


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp_ntz")


def _quarantine_reason() -> Column:
    return (F.when(~F.col("_valid"), "not a valid record")
            .when(~is_uuid("test_id"), "test_id is not a UUID")
            .when(~F.col("_app_known"), "unknown app_id")
            .when(~F.col("_scenario_known"), "unknown scenario_id"))


def flag_batch(events: DataFrame, apps: DataFrame, scenarios: DataFrame,
               per_arrival_day: bool = False, clean_first: bool = True) -> DataFrame:
    """Clean a batch and flag each remaining row loadable or not.

    clean_first keeps the first valid arrival of each exact test id before
    ids are checked, as a batch loader does; per_arrival_day does so within
    each arrival day, as a day-by-day replay does. Without clean_first,
    every row is a candidate, invalid ones get a reason too, and the earliest
    loadable one wins, as a stream loader does. Rows carry the raw columns (canonical id, parsed
    times), _day, ingest_seq and _reason, NULL when the row is loadable. Other
    rows also have the test id as it was received.
    """
    parsed = events.withColumns({"_start": parse_wallclock("start_time"), "_end": parse_wallclock("end_time"),
                                 "_day": F.to_date("received_at")})
    valid = (parsed.withColumn("_valid", is_valid_record(F.col("_start"), F.col("_end")))
             .drop("start_time", "end_time"))
    if clean_first:
        valid = valid.filter("_valid")
        part = ["_day", "test_id"] if per_arrival_day else ["test_id"]
        w = Window.partitionBy(*part).orderBy("ingest_seq")
        valid = valid.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    flagged = known_ids(valid, apps, scenarios).withColumn("_reason", _quarantine_reason())
    return flagged.select(
        canonical_uuid("test_id").alias("test_id"), "app_id", "scenario_id",
        F.col("_start").alias("start_time"), F.col("_end").alias("end_time"),
        "duration_ms", "status", "error_message", "metadata_json",
        F.col("received_at").alias("created_at"), "_day", "ingest_seq",
        F.when(F.col("_reason").isNotNull(), F.col("test_id")).alias("_received_id"), "_reason")


def loadable_rows(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col("_reason").isNull()).drop("_received_id", "_reason")


def quarantined_rows(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col("_reason").isNotNull()).select(
        "ingest_seq", F.col("_received_id").alias("test_id"), F.col("_reason").alias("reason"),
        F.col("_day").alias("run_date"))


def latest_deliveries(events: DataFrame, apps: DataFrame, scenarios: DataFrame) -> DataFrame:
    """The nine raw columns of each run's latest loadable delivery."""
    loadable = loadable_rows(flag_batch(events, apps, scenarios, clean_first=False))
    latest = Window.partitionBy("test_id").orderBy(F.desc("ingest_seq"))
    return (loadable.withColumn("_r", F.row_number().over(latest)).filter("_r = 1").select(*RAW_COLUMNS))


def mark_new_runs(flagged: DataFrame, raw: DataFrame, per_arrival_day: bool = False) -> DataFrame:
    """The flagged batch with _new: true for the row to load of each canonical
    test id that raw lacks. It is the loadable row with the smallest
    ingest_seq; in a day-by-day replay, the smallest of the first arrival day
    that has one.

    Rows move once, to where their id is ranked and looked up in raw. Rows that
    can't be loaded have no rivals: they go by their number and end without id.
    """
    order = ["_day", "ingest_seq"] if per_arrival_day else ["ingest_seq"]
    loadable = F.col("_reason").isNull()
    keyed = flagged.withColumn("test_id", F.when(loadable, F.col("test_id")).otherwise(F.col("ingest_seq").cast("string")))
    ranked = keyed.withColumn("_r", F.row_number().over(Window.partitionBy("test_id").orderBy(*order)))
    known = raw.select("test_id").distinct().withColumn("_known", F.lit(True))
    return (ranked.join(known, "test_id", "left")
            .withColumn("_new", loadable & (F.col("_r") == 1) & F.col("_known").isNull())
            .withColumn("test_id", F.when(loadable, F.col("test_id"))).drop("_r", "_known"))


@dataclass
class RawLoad:
    """Outcome of a raw load. `flagged` is the saved batch as mark_new_runs gives
    it, `earlier` what raw had gained under the batch's arrival days before."""

    rows_inserted: int
    violations: DataFrame | None = None
    rows_cleaned: int = 0
    quarantined: int = 0
    flagged: DataFrame | None = None
    earlier: DataFrame | None = None


def load_raw(store: LayerStore, events: DataFrame, apps: DataFrame,
             scenarios: DataFrame) -> RawLoad:
    """Append a cleaned batch to raw, all or nothing.

    The batch is rejected when any test id is not a UUID, two rows share a
    canonical id, an id is already in raw, or an app or scenario id is
    unknown. The checks run before anything is written.

    If the append of a batch was stopped halfway, raw holds some of its rows
    and lacks others. The same call then appends the missing rows.
    """
    flagged = store.stash(known_ids(clean_runs(events), apps, scenarios)
                          .withColumn("_canon", canonical_uuid("test_id")), "batch")
    rows = flagged.select(F.col("_canon").alias("test_id"), *RAW_COLUMNS[1:],
                          F.col("received_at").alias("created_at"))
    days = distinct_dates(rows.select(F.to_date("created_at")))
    n = rows.count()
    landed = store.stash(rows.intersect(store.read_days("raw", days, added=True).select(*RAW_TABLE_COLUMNS)), "landed")
    if landed.count() == n:
        landed = landed.limit(0)
    present = keys_present(store.read("raw"), rows.filter("test_id is not null")).join(landed, "test_id", "left_anti")
    repeated = (flagged.filter(F.col("_canon").isNotNull()).groupBy("_canon")
                .agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_canon"))
    v = (flagged.join(repeated.withColumn("_rep", F.lit(True)), "_canon", "left")
         .join(present.select(F.col("test_id").alias("_canon"), F.lit(True).alias("_in_raw")),
               "_canon", "left"))
    reason = (F.when(F.col("_canon").isNull(), "test_id is not a UUID")
              .when(F.col("_rep").isNotNull(), "test_id repeated in batch")
              .when(F.col("_in_raw").isNotNull(), "test_id already in raw")
              .when(~F.col("_app_known"), "unknown app_id")
              .when(~F.col("_scenario_known"), "unknown scenario_id"))
    violations = store.stash(v.select("ingest_seq", "test_id", reason.alias("reason"))
                             .filter(F.col("reason").isNotNull()), "violations")
    if not violations.isEmpty():
        return RawLoad(rows_inserted=0, violations=violations)
    store.append("raw", rows.join(landed, "test_id", "left_anti"))
    return RawLoad(rows_inserted=n, violations=violations)


def load_raw_resume(store: LayerStore, events: DataFrame, apps: DataFrame,
                    scenarios: DataFrame, per_arrival_day: bool = False,
                    clean_first: bool = True) -> RawLoad:
    """Append a cleaned batch to raw, quarantining bad rows and skipping
    runs raw already has, so a rerun loads nothing twice.

    The batch is saved with its new rows marked before the append, so the
    counts and all writes see the same rows even if tasks are retried.
    """
    flagged = flag_batch(events, apps, scenarios, per_arrival_day, clean_first)
    flagged = store.stash(mark_new_runs(flagged, store.read("raw"), per_arrival_day), "batch")
    earlier = store.read_days("raw", distinct_dates(flagged.select("_day")), added=True)
    append_quarantine(store, quarantined_rows(flagged))
    store.append("raw", flagged.filter("_new").select(*RAW_TABLE_COLUMNS))
    n = flagged.agg(F.count(F.lit(1)).alias("cleaned"), F.count("_reason").alias("quarantined"),
                    F.count_if("_new").alias("inserted")).first()
    return RawLoad(rows_inserted=n["inserted"], rows_cleaned=n["cleaned"], quarantined=n["quarantined"],
                   flagged=flagged, earlier=earlier)


def loaded_rows(store: LayerStore, load: RawLoad) -> DataFrame:
    """The raw rows that this store has gained from a batch.

    Those are the batch's new rows. After a stop, raw also holds rows that the
    stopped run loaded. They are read from raw itself, where they lie under the
    batch's arrival days, so that a rerun takes them through the other layers.
    """
    new = load.flagged.filter("_new").select(*RAW_TABLE_COLUMNS)
    if load.earlier.isEmpty():
        return new
    ids = loadable_rows(load.flagged).select("test_id").distinct()
    return new.unionByName(store.stash(load.earlier.select(*RAW_TABLE_COLUMNS).join(ids, "test_id", "left_semi"), "landed"))


def append_quarantine(store: LayerStore, quarantine: DataFrame) -> None:
    """Append quarantined rows not recorded yet, so a rerun adds none twice."""
    seen = store.read("quarantine").select("ingest_seq", "reason")
    store.append("quarantine", quarantine.join(seen, ["ingest_seq", "reason"], "left_anti"))


@dataclass
class Staged:
    """Outcome of a staging step."""

    rows_staged: int
    unmapped_apps: int
    unmapped_scenarios: int
    new_dates: DataFrame = field(default=None)


def _on_day(c: str, day) -> Column:
    start = F.lit(day).cast("timestamp_ntz")
    return (F.col(c) >= start) & (F.col(c) < start + F.expr("INTERVAL 1 DAY"))


def stage_new_runs(store: LayerStore, raw_rows: DataFrame, apps: DataFrame,
                   scenarios: DataFrame, staged_at) -> DataFrame:
    """Stage raw rows whose test id staging lacks, with current names.
    Returns the rows staged.

    A staged run has the start time of its raw row, so only the rows' start
    dates are searched. The ids found there are saved first: they are few
    unless a stopped load is repeated, and then Spark need not shuffle the rows
    to leave them out."""
    days = distinct_dates(raw_rows.select(F.to_date("start_time")))
    present = store.stash(keys_present(store.read_days("staging", days), raw_rows), "staged_before")
    new = raw_rows.join(present, "test_id", "left_anti")
    staged = stage_enrich(new, apps, scenarios).withColumn("created_at", _ts(staged_at))
    store.append("staging", staged)
    return staged


def populate_staging(store: LayerStore, day, apps: DataFrame, scenarios: DataFrame,
                     staged_at) -> Staged:
    """Stage the raw rows ingested on `day`; rows already staged keep their
    first version, so later renames do not reach them."""
    raw_day = store.read_days("raw", [day]).filter(_on_day("created_at", day))
    staged = stage_new_runs(store, raw_day, apps, scenarios, staged_at)
    today = store.read("staging").filter(_on_day("created_at", staged_at.date())).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("app_name").isNull()).alias("a"),
        F.count_if(F.col("scenario_name").isNull()).alias("s")).first()
    dates = staged.select(F.to_date("start_time").alias("d")).distinct()
    return Staged(rows_staged=today["n"], unmapped_apps=today["a"],
                  unmapped_scenarios=today["s"], new_dates=dates)


def assign_metric_ids(fresh: DataFrame, mart: DataFrame) -> DataFrame:
    """Keys of `fresh` that the mart lacks, with metric ids after the
    mart's largest, ranked by metric_date then app_id, without gaps."""
    new_keys = fresh.select("app_id", "metric_date").join(
        mart.select("app_id", "metric_date"), ["app_id", "metric_date"], "left_anti")
    return sequence_ids(new_keys, ["metric_date", "app_id"], max_or_zero(mart, "metric_id"),
                        "metric_id").select("metric_id", "app_id", "metric_date")


def upsert_mart(store: LayerStore, fresh: DataFrame, loaded_at) -> int:
    """Upsert mart rows on (app_id, metric_date), replacing only the dates
    that `fresh` has rows for. fresh has one row for each key.

    A matched row takes every new measure, NULL included, and keeps its
    metric_id and created_at; a new key gets the next metric id and
    `loaded_at`. Other rows of a touched date stay. Spark puts the new
    partitions in place once all of them are written. After a stop the same
    call can be repeated, as the measures come from staging and older rows
    from the given history.
    """
    fresh = store.stash(fresh, "fresh_metrics")
    days = distinct_dates(fresh.select("metric_date"))
    if not days:
        return 0
    ids = assign_metric_ids(fresh, store.read("mart"))
    batch = fresh.join(ids, ["app_id", "metric_date"], "left")
    merged = upsert(store.read_days("mart", days), batch, ["app_id", "metric_date"], list(MART_MEASURES),
                    insert_defaults={"created_at": _ts(loaded_at)}, unique=True)
    # A date has one row for each application at most, so its size is bounded and
    # most of the time goes into creating files, which tasks do side by side.
    tasks = min(len(days), int(store.spark.conf.get("spark.sql.shuffle.partitions")))
    store.overwrite_partitions("mart", merged.select(*MART_COLUMNS), tasks)
    return fresh.count()


def distinct_dates(dates) -> list:
    """The distinct dates of a list or a one-column DataFrame, as a list.

    A set of calendar dates is bounded by the span of the data (a few
    hundred values), so it is brought to the driver and used as a static
    partition filter, which prunes folders before any file is read.
    """
    if isinstance(dates, DataFrame):
        return sorted(r[0] for r in dates.distinct().collect() if r[0] is not None)
    return sorted(set(dates))


def refresh_metrics(store: LayerStore, dates, loaded_at,
                    staged: DataFrame | None = None) -> int:
    """Recompute the mart rows of `dates` (a list, or a one-column
    DataFrame) from staged runs and upsert them. A date without staged runs
    writes nothing. Returns the rows upserted.

    Staged runs come from the store's staging layer unless given.
    """
    days = distinct_dates(dates)
    if not days:
        return 0
    if staged is None:
        staged = store.read_days("staging", days)
    staged = staged.filter(F.to_date("start_time").isin(days))
    fresh = project_metrics(daily_metrics(staged))
    return upsert_mart(store, fresh, loaded_at)


def initialize(store: LayerStore, raw: DataFrame, apps: DataFrame, scenarios: DataFrame,
               mart: DataFrame) -> None:
    """Start state of the layers: raw as given, staging as raw with names,
    the mart as given."""
    store.append("raw", raw.select(*RAW_TABLE_COLUMNS))
    store.append("staging", stage_enrich(raw, apps, scenarios))
    store.append("mart", mart.select(*MART_COLUMNS))


@dataclass
class DailyRun:
    """Counts of one daily run."""

    run_date: dt.date
    quality: dict
    rows_cleaned: int
    rows_loaded: int
    rows_quarantined: int
    rows_staged: int
    rows_upserted: int
    resumed_steps: list


def daily_run(store: LayerStore, events: DataFrame, day, apps: DataFrame,
              scenarios: DataFrame, loaded_at) -> DailyRun:
    """Clean the runs received on `day`, load raw, stage and refresh that
    date's mart rows.

    Steps are journaled. A run that finds steps of the same day already in
    the journal is completing a stopped attempt: it runs every step again,
    each being idempotent.
    """
    done = [r["step"] for r in store.steps_done(day).select("step").collect()]
    batch = events.filter(_on_day("received_at", day))
    quality = quality_checks(batch).first().asDict()
    store.record_step(day, "quality_checks", quality["total_records"], loaded_at)
    load = load_raw_resume(store, batch, apps, scenarios)
    store.record_step(day, "load_raw", load.rows_inserted, loaded_at)
    staged = populate_staging(store, day, apps, scenarios, loaded_at)
    store.record_step(day, "populate_staging", staged.rows_staged, loaded_at)
    upserted = refresh_metrics(store, [day], loaded_at)
    store.record_step(day, "refresh_metrics", upserted, loaded_at)
    return DailyRun(run_date=day, quality=quality, rows_cleaned=load.rows_cleaned,
                    rows_loaded=load.rows_inserted,
                    rows_quarantined=load.quarantined, rows_staged=staged.rows_staged,
                    rows_upserted=upserted, resumed_steps=done)


def load_missing_days(store: LayerStore, events: DataFrame, apps: DataFrame, scenarios: DataFrame,
                      loaded_at, until: dt.date | None = None) -> DataFrame:
    """Bring raw, staging and mart up to date with all arrival days, or those
    up to `until`, that the log of loads lacks. Returns the log: one row per
    load_date with the counts of schemas.LOADS.

    Loading days one after another gives each canonical test id the loadable
    row of the first day that has one, the smallest ingest_seq of that day
    winning; cleaning happens within each day. That is one keyed job over all
    days, which is how it runs here: a single load, a single staging insert
    and a single mart upsert over the arrival dates and the start dates of the
    staged runs. So it makes no difference how days are spread over calls.

    A day enters the log when its rows are in all layers. The counts come
    from the layers and the batch, so a call repeated after a stop gives the
    same ones. A day in the log is closed: rows that turn up for it later are
    not loaded, and rows once in raw don't change.
    """
    day = F.to_date("received_at")
    done = store.read("loads").select("load_date")
    received = events.groupBy(day.alias("load_date")).agg(F.count(F.lit(1)).alias("received"))
    if until is not None:
        received = received.filter(F.col("load_date") <= F.lit(until))
    received = store.stash(received.join(done, "load_date", "left_anti"), "days")
    days = distinct_dates(received.select("load_date"))
    if not days:
        return store.read("loads")
    load = load_raw_resume(store, events.filter(day.isin(days)), apps, scenarios, per_arrival_day=True)
    gained = loaded_rows(store, load)
    newly_staged = stage_new_runs(store, gained, apps, scenarios, loaded_at)
    starts = distinct_dates(gained.select(F.to_date("start_time")))
    refresh_metrics(store, [*days, *starts], loaded_at)

    judged = load.flagged.groupBy(F.col("_day").alias("load_date")).agg(
        F.count(F.lit(1)).alias("cleaned"), F.count("_reason").alias("quarantined"))
    if newly_staged.count() == gained.count():
        gained = gained.withColumn("_staged", F.lit(1))
    else:
        staged = store.read_days("staging", starts, added=True).select("test_id", F.lit(1).alias("_staged"))
        gained = gained.join(staged, "test_id", "left")
    landed = (gained.groupBy(F.to_date("created_at").alias("load_date"))
              .agg(F.count(F.lit(1)).alias("inserted"), F.count("_staged").alias("staged")))
    log = (received.join(judged, "load_date", "left").join(landed, "load_date", "left").na.fill(0)
           .withColumn("skipped", F.expr("cleaned - quarantined - inserted")))
    store.append("loads", log.select(*LOADS.fieldNames()).coalesce(1))
    return store.read("loads")


def truncate_layers(store: LayerStore) -> None:
    """Empty raw, staging and mart; the dimensions are not layers."""
    for name in ("raw", "staging", "mart"):
        store.truncate(name)


def layer_counts(raw: DataFrame, staging: DataFrame, mart: DataFrame) -> DataFrame:
    """(layer, record_count) for raw, staging and mart."""
    def one(name, df):
        return df.agg(F.count(F.lit(1)).alias("record_count")).select(
            F.lit(name).alias("layer"), "record_count")
    return one("raw", raw).unionByName(one("staging", staging)).unionByName(one("mart", mart))


def mart_reconciliation(raw: DataFrame, mart: DataFrame) -> DataFrame:
    """Application-days where the stored mart and metrics recomputed from
    raw disagree, over the span of raw's start dates."""
    recomputed = project_metrics(daily_metrics(raw))
    span = raw.agg(F.min(F.to_date("start_time")).alias("lo"),
                   F.max(F.to_date("start_time")).alias("hi"))
    stored = mart.join(F.broadcast(span), F.col("metric_date").between(F.col("lo"), F.col("hi")),
                       "left_semi")
    m = stored.select("app_id", "metric_date", *[F.col(c).alias(f"m_{c}") for c in MART_MEASURES],
                      F.lit(True).alias("_in_mart"))
    r = recomputed.select("app_id", "metric_date",
                          *[F.col(c).alias(f"r_{c}") for c in MART_MEASURES],
                          F.lit(True).alias("_in_recomputed"))
    j = m.join(r, ["app_id", "metric_date"], "full_outer")
    differs = F.lit(False)
    for c in MART_MEASURES:
        differs = differs | ~F.col(f"m_{c}").eqNullSafe(F.col(f"r_{c}"))
    issue = (F.when(F.col("_in_mart").isNull(), "missing_in_mart")
             .when(F.col("_in_recomputed").isNull(), "extra_in_mart")
             .when(differs, "mismatch"))
    return (j.select("app_id", "metric_date", issue.alias("issue"),
                     F.col("m_total_tests").alias("mart_total_tests"),
                     F.col("r_total_tests").alias("recomputed_total_tests"),
                     F.col("m_uptime_percentage").alias("mart_uptime_percentage"),
                     F.col("r_uptime_percentage").alias("recomputed_uptime_percentage"))
            .filter(F.col("issue").isNotNull()))


# Expected-result SQL (DuckDB) over views run_events, loaded_runs, apps, scenarios
# and metric_history, stating the layers' contents after each job. Load
# times default as the jobs' entry points set them.

RAW_SELECT = ("test_id, app_id, scenario_id, start_time, end_time, duration_ms, status,"
              " error_message, metadata_json, created_at")


def loadable_sql(source: str = "run_events", per_day: bool = False,
                 clean_first: bool = True) -> str:
    """Valid rows of `source` with a UUID and known ids, raw-shaped, with
    _day and ingest_seq; cleaned first as flag_batch does."""
    base = (f"SELECT *, CAST(received_at AS DATE) AS _day FROM ({source})"
            f" WHERE {IS_VALID_SQL}")
    if clean_first:
        part = "_day, test_id" if per_day else "test_id"
        base = (f"SELECT * EXCLUDE (_r) FROM (SELECT *, row_number() OVER (PARTITION BY"
                f" {part} ORDER BY ingest_seq) AS _r FROM ({base})) WHERE _r = 1")
    return (
        f"SELECT {dsql.canonical_uuid('b.test_id')} AS test_id, b.app_id, b.scenario_id,"
        f" {duckdb_wallclock('b.start_time')} AS start_time,"
        f" {duckdb_wallclock('b.end_time')} AS end_time, b.duration_ms, b.status,"
        " b.error_message, b.metadata_json, b.received_at AS created_at, b._day, b.ingest_seq"
        f" FROM ({base}) b JOIN apps a ON b.app_id = a.app_id"
        f" JOIN scenarios s ON b.scenario_id = s.scenario_id WHERE {dsql.is_uuid('b.test_id')}"
    )


def new_runs_sql(source: str = "run_events", per_day: bool = False,
                 clean_first: bool = True) -> str:
    """Per canonical id missing from loaded_runs, its first loadable row."""
    order = "_day, ingest_seq" if per_day else "ingest_seq"
    return (
        f"SELECT {RAW_SELECT} FROM (SELECT *, row_number() OVER (PARTITION BY test_id"
        f" ORDER BY {order}) AS _r FROM ({loadable_sql(source, per_day, clean_first)}) l"
        " WHERE test_id NOT IN (SELECT test_id FROM loaded_runs)) WHERE _r = 1"
    )


LOAD_RAW_RESUME_SQL = f"SELECT * FROM loaded_runs UNION ALL {new_runs_sql()}"

STREAM_DEDUP_RAW_SQL = (
    f"SELECT * FROM loaded_runs UNION ALL {new_runs_sql(clean_first=False)}"
)

LOAD_RAW_SQL = (
    f"WITH b AS (SELECT c.*, {dsql.canonical_uuid('c.test_id')} AS cid,"
    " a.app_id IS NOT NULL AS ka, s.scenario_id IS NOT NULL AS ks"
    f" FROM ({CLEAN_RUNS_SQL}) c LEFT JOIN apps a ON c.app_id = a.app_id"
    " LEFT JOIN scenarios s ON c.scenario_id = s.scenario_id),"
    " bad AS (SELECT count(*) AS n FROM b WHERE cid IS NULL OR NOT ka OR NOT ks"
    " OR cid IN (SELECT test_id FROM loaded_runs)"
    " OR cid IN (SELECT cid FROM b WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1))"
    " SELECT * FROM loaded_runs UNION ALL SELECT cid, app_id, scenario_id, start_time,"
    " end_time, duration_ms, status, error_message, metadata_json, received_at FROM b"
    " WHERE (SELECT n FROM bad) = 0"
)


def mart_upsert_sql(fresh_sql: str, loaded_at_sql: str) -> str:
    """metric_history upserted with the mart rows fresh_sql gives."""
    measures = ("total_tests, passed_tests, failed_tests, uptime_percentage, avg_duration_ms,"
                " mttr_minutes, rto_compliant")
    fm = ", ".join(f"f.{c.strip()}" for c in measures.split(","))
    return (
        f"WITH f AS ({fresh_sql}), m AS (SELECT * FROM metric_history)"
        " SELECT m.* FROM m WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.app_id = m.app_id"
        " AND f.metric_date = m.metric_date)"
        f" UNION ALL SELECT m.metric_id, f.app_id, f.metric_date, {fm}, m.created_at"
        " FROM f JOIN m ON f.app_id = m.app_id AND f.metric_date = m.metric_date"
        " UNION ALL SELECT CAST((SELECT coalesce(max(metric_id), 0) FROM m)"
        " + row_number() OVER (ORDER BY f.metric_date, f.app_id) AS INTEGER), f.app_id,"
        f" f.metric_date, {fm}, {loaded_at_sql} FROM f WHERE NOT EXISTS (SELECT 1 FROM m"
        " WHERE m.app_id = f.app_id AND m.metric_date = f.metric_date)"
    )


def _fresh(runs_sql: str) -> str:
    return project_metrics_sql(daily_metrics_sql(runs_sql))


_RUN_EVENTS_LOAD_TIME = "(SELECT max(received_at) FROM run_events)"

REFRESH_METRICS_SQL = mart_upsert_sql(_fresh("SELECT * FROM loaded_runs"),
                                      "(SELECT max(created_at) FROM loaded_runs)")


def _replay_sql(new_sql: str, dates_sql: str) -> str:
    staged = (f"SELECT {RAW_SELECT} FROM loaded_runs UNION ALL {new_sql}")
    runs = (f"SELECT * FROM ({staged}) WHERE CAST(start_time AS DATE) IN ({dates_sql})")
    return mart_upsert_sql(_fresh(runs), _RUN_EVENTS_LOAD_TIME)


_NEW_BY_DAY = new_runs_sql(per_day=True)
KEEP_LAYERS_CURRENT_SQL = (
    "WITH r AS (SELECT CAST(received_at AS DATE) AS load_date, count(*) AS received FROM run_events GROUP BY 1),"
    f" c AS (SELECT *, CAST(received_at AS DATE) AS load_date FROM run_events WHERE {IS_VALID_SQL}"
    " QUALIFY row_number() OVER (PARTITION BY CAST(received_at AS DATE), test_id ORDER BY ingest_seq) = 1),"
    f" q AS (SELECT load_date, count(*) AS cleaned, count(*) FILTER (WHERE NOT {dsql.is_uuid('test_id')}"
    " OR app_id NOT IN (SELECT app_id FROM apps) OR scenario_id NOT IN (SELECT scenario_id FROM scenarios))"
    " AS quarantined FROM c GROUP BY 1),"
    f" n AS (SELECT _day AS load_date, count(*) AS inserted FROM (SELECT * FROM ({loadable_sql(per_day=True)})"
    " WHERE test_id NOT IN (SELECT test_id FROM loaded_runs)"
    " QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY _day, ingest_seq) = 1) GROUP BY 1)"
    " SELECT r.load_date, received, coalesce(cleaned, 0) AS cleaned, coalesce(quarantined, 0) AS quarantined,"
    " coalesce(inserted, 0) AS inserted, coalesce(cleaned - quarantined, 0) - coalesce(inserted, 0) AS skipped,"
    " coalesce(inserted, 0) AS staged FROM r LEFT JOIN q ON r.load_date = q.load_date"
    " LEFT JOIN n ON r.load_date = n.load_date"
)

BACKFILL_LAYERS_SQL = _replay_sql(
    _NEW_BY_DAY, "SELECT CAST(received_at AS DATE) FROM run_events UNION SELECT"
    f" CAST(start_time AS DATE) FROM ({_NEW_BY_DAY})")

_NEW_STREAMED = new_runs_sql(clean_first=False)
STREAM_RUNS_TO_MART_SQL = _replay_sql(
    _NEW_STREAMED, f"SELECT CAST(start_time AS DATE) FROM ({_NEW_STREAMED})")

_RUN_DAY = (f"(SELECT max(CAST({duckdb_wallclock('start_time')} AS DATE)) FROM run_events"
            f" WHERE {IS_VALID_SQL})")
_DAY_BATCH = f"SELECT * FROM run_events WHERE CAST(received_at AS DATE) = {_RUN_DAY}"
DAILY_RUN_SQL = (
    f"SELECT * FROM ({_replay_sql(new_runs_sql(_DAY_BATCH), f'SELECT {_RUN_DAY}')})"
    f" WHERE metric_date = {_RUN_DAY}"
)

STAGE_ENRICH_SQL = (
    "SELECT r.test_id, r.app_id, a.app_name, r.scenario_id, s.scenario_name, r.start_time,"
    " r.end_time, r.duration_ms, r.status, r.error_message, r.metadata_json, r.created_at"
    " FROM loaded_runs r LEFT JOIN apps a ON r.app_id = a.app_id"
    " LEFT JOIN scenarios s ON r.scenario_id = s.scenario_id"
)

_INGEST_DAY = "(SELECT max(CAST(created_at AS DATE)) FROM loaded_runs)"
POPULATE_STAGING_SQL = (
    "SELECT test_id, app_id, app_name, scenario_id, scenario_name, start_time, end_time,"
    " duration_ms, status, error_message, metadata_json,"
    f" CAST({_INGEST_DAY} AS TIMESTAMP) + INTERVAL 86399 SECOND AS created_at"
    f" FROM ({STAGE_ENRICH_SQL}) WHERE CAST(created_at AS DATE) = {_INGEST_DAY}"
)

SLICE_BY_INGEST_DATE_SQL = (
    f"SELECT * FROM loaded_runs WHERE CAST(created_at AS DATE) = {_INGEST_DAY}"
)

SLICE_BY_EVENT_DATE_SQL = (
    "SELECT test_id, app_id, scenario_id, start_time, end_time, duration_ms, status"
    " FROM loaded_runs WHERE CAST(start_time AS DATE) ="
    " (SELECT max(CAST(start_time AS DATE)) FROM loaded_runs)"
)

LAYER_COUNTS_SQL = (
    "SELECT 'raw' AS layer, count(*) AS record_count FROM loaded_runs"
    " UNION ALL SELECT 'staging', count(*) FROM loaded_runs"
    " UNION ALL SELECT 'mart', count(*) FROM metric_history"
)

TRUNCATE_LAYERS_SQL = (
    "SELECT 'raw' AS layer, 0::BIGINT AS record_count UNION ALL SELECT 'staging', 0"
    " UNION ALL SELECT 'mart', 0 UNION ALL SELECT 'applications', count(*) FROM apps"
    " UNION ALL SELECT 'scenarios', count(*) FROM scenarios"
)

_RECOMPUTED = _fresh("SELECT * FROM loaded_runs")
MART_RECONCILIATION_SQL = (
    f"WITH r AS ({_RECOMPUTED}), m AS (SELECT * FROM metric_history WHERE metric_date"
    " BETWEEN (SELECT min(CAST(start_time AS DATE)) FROM loaded_runs)"
    " AND (SELECT max(CAST(start_time AS DATE)) FROM loaded_runs)),"
    " j AS (SELECT coalesce(m.app_id, r.app_id) AS app_id,"
    " coalesce(m.metric_date, r.metric_date) AS metric_date, m.app_id IS NOT NULL AS in_m,"
    " r.app_id IS NOT NULL AS in_r, m.total_tests AS mt, r.total_tests AS rt,"
    " m.uptime_percentage AS mu, r.uptime_percentage AS ru, ("
    + " OR ".join(f"m.{c} IS DISTINCT FROM r.{c}" for c in MART_MEASURES)
    + ") AS differs FROM m FULL OUTER JOIN r ON m.app_id = r.app_id"
    " AND m.metric_date = r.metric_date)"
    " SELECT app_id, metric_date, CASE WHEN NOT in_m THEN 'missing_in_mart'"
    " WHEN NOT in_r THEN 'extra_in_mart' ELSE 'mismatch' END AS issue,"
    " mt AS mart_total_tests, rt AS recomputed_total_tests,"
    " mu AS mart_uptime_percentage, ru AS recomputed_uptime_percentage"
    " FROM j WHERE NOT in_m OR NOT in_r OR differs"
)

ASSIGN_SURROGATE_KEYS_SQL = (
    "SELECT CAST((SELECT max(metric_id) FROM metric_history) + row_number() OVER"
    " (ORDER BY metric_date, app_id) AS INTEGER) AS metric_id, app_id, metric_date"
    f" FROM ({_RECOMPUTED}) f WHERE NOT EXISTS (SELECT 1 FROM metric_history m"
    " WHERE m.app_id = f.app_id AND m.metric_date = f.metric_date)"
)

QUARANTINE_SUMMARY_SQL = (
    "SELECT CAST(b.received_at AS DATE) AS received_date, CASE"
    f" WHEN NOT {dsql.is_uuid('b.test_id')} THEN 'test_id is not a UUID'"
    " WHEN a.app_id IS NULL THEN 'unknown app_id'"
    " ELSE 'unknown scenario_id' END AS reason, count(*) AS rows,"
    " count(DISTINCT b.test_id) AS distinct_test_ids FROM (SELECT * EXCLUDE (_r) FROM ("
    "SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY ingest_seq) AS _r"
    f" FROM run_events WHERE {IS_VALID_SQL}) WHERE _r = 1) b"
    " LEFT JOIN apps a ON b.app_id = a.app_id LEFT JOIN scenarios s"
    " ON b.scenario_id = s.scenario_id"
    f" WHERE NOT {dsql.is_uuid('b.test_id')} OR a.app_id IS NULL OR s.scenario_id IS NULL"
    " GROUP BY 1, 2"
)

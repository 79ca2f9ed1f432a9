"""Cleaning of incoming run records.

Incoming records carry their times as text and may be invalid, repeated or
re-sent. Cleaning keeps the valid ones, parses their times and keeps the
first valid arrival of each run. Arrival order is the `ingest_seq` column,
so results do not depend on how the input is partitioned.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chaosledger.functions.timestamps import format_wallclock, parse_wallclock
from chaosledger.schemas import RAW_COLUMNS, REQUIRED_COLUMNS, STATUSES

CLEAN_COLUMNS = (
    "test_id", "app_id", "scenario_id", "start_time", "end_time", "duration_ms", "status",
    "error_message", "metadata_json", "ingest_seq", "received_at",
)

ENRICHED_COLUMNS = CLEAN_COLUMNS + (
    "test_hour", "test_date", "duration_minutes", "is_critical_failure",
)

# A failed run is critical when it took strictly longer than this.
CRITICAL_FAILURE_MINUTES = 5


def is_valid_record(start: Column | None = None, end: Column | None = None) -> Column:
    """Never-NULL flag: the required fields are present, status is exactly
    'passed' or 'failed', duration and app id are positive and both times
    parse. Scenario range, id format and unknown ids are not checked.

    start and end are the parsed times when the caller has them already.
    """
    start = parse_wallclock("start_time") if start is None else start
    end = parse_wallclock("end_time") if end is None else end
    present = [F.col(c).isNotNull() for c in REQUIRED_COLUMNS]
    rules = present + [
        F.col("status").isin(*STATUSES),
        F.col("duration_ms") > 0,
        F.col("app_id") > 0,
        start.isNotNull(),
        end.isNotNull(),
    ]
    cond = rules[0]
    for r in rules[1:]:
        cond = cond & r
    return F.coalesce(cond, F.lit(False))


def validate_records(events: DataFrame) -> DataFrame:
    """One row per incoming row: ingest_seq, test_id and is_valid."""
    return events.select("ingest_seq", "test_id", is_valid_record().alias("is_valid"))


def filter_valid(events: DataFrame) -> DataFrame:
    """Incoming rows that pass validation, unchanged and not de-duplicated."""
    return events.filter(is_valid_record())


def parse_timestamps(events: DataFrame) -> DataFrame:
    """Every incoming row with its times parsed; unparseable text gives NULL."""
    return events.select(
        "ingest_seq", "test_id",
        parse_wallclock("start_time").alias("start_time"),
        parse_wallclock("end_time").alias("end_time"),
    )


def keep_first(df: DataFrame, key: str = "test_id", order: str = "ingest_seq") -> DataFrame:
    """The row with the smallest `order` per non-NULL `key`.

    One shuffle on the key. Spark limits each key's rows before the
    exchange, so repeats are dropped on the map side.
    """
    w = Window.partitionBy(key).orderBy(order)
    return (df.filter(F.col(key).isNotNull())
            .withColumn("_arrival_rank", F.row_number().over(w))
            .filter(F.col("_arrival_rank") == 1)
            .drop("_arrival_rank"))


def dedup_keep_first(events: DataFrame) -> DataFrame:
    """First arrival of each test_id, compared as exact text, no validation."""
    return keep_first(events).select(*CLEAN_COLUMNS)


def clean_runs(events: DataFrame) -> DataFrame:
    """Valid records, first valid arrival per test_id, times parsed.

    Times are parsed once, and validation reads the parsed values.
    """
    parsed = events.select(
        "test_id", "app_id", "scenario_id",
        parse_wallclock("start_time").alias("_start"),
        parse_wallclock("end_time").alias("_end"),
        "duration_ms", "status", "error_message", "metadata_json", "ingest_seq", "received_at",
        "start_time", "end_time",
    )
    valid = parsed.filter(is_valid_record(F.col("_start"), F.col("_end")))
    first = keep_first(valid)
    return first.select(
        "test_id", "app_id", "scenario_id",
        F.col("_start").alias("start_time"), F.col("_end").alias("end_time"),
        "duration_ms", "status", "error_message", "metadata_json", "ingest_seq", "received_at",
    )


def clean_file_records(records: DataFrame) -> DataFrame:
    """Valid records of files, the first to arrive per test_id, times parsed.

    Records have no arrival number: files arrive by date, and their records
    by position.
    """
    parsed = records.withColumns({"_start": parse_wallclock("start_time"), "_end": parse_wallclock("end_time")})
    valid = parsed.filter(is_valid_record(F.col("_start"), F.col("_end")))
    arrival = Window.partitionBy("test_id").orderBy("file_date", "position")
    first = valid.withColumn("_rank", F.row_number().over(arrival)).filter("_rank = 1")
    return first.withColumns({"start_time": F.col("_start"), "end_time": F.col("_end")}).select(
        *RAW_COLUMNS, "file_date", "position")


def enrich(runs: DataFrame) -> DataFrame:
    """Adds test_hour, test_date, duration_minutes and is_critical_failure to
    runs with parsed times. The date is the start date even when a run ends
    the next day."""
    minutes = F.col("duration_ms") / F.lit(60000.0)
    return runs.select(
        "*",
        F.hour("start_time").alias("test_hour"),
        F.to_date("start_time").alias("test_date"),
        minutes.alias("duration_minutes"),
        ((F.col("status") == "failed") & (minutes > CRITICAL_FAILURE_MINUTES))
        .alias("is_critical_failure"),
    )


def enrich_runs(events: DataFrame) -> DataFrame:
    """Clean runs with hour, date, minutes and the critical-failure flag."""
    return enrich(clean_runs(events))


def format_timestamps(events: DataFrame) -> DataFrame:
    """test_id with start and end rendered as yyyy-MM-dd'T'HH:mm:ss.SSSSSS."""
    return clean_runs(events).select(
        "test_id",
        format_wallclock("start_time").alias("start_time"),
        format_wallclock("end_time").alias("end_time"),
    )


def project_raw(runs: DataFrame) -> DataFrame:
    """The nine columns raw stores, from clean runs."""
    return runs.select(
        "test_id", F.col("app_id").cast("int"), F.col("scenario_id").cast("int"),
        "start_time", "end_time", F.col("duration_ms").cast("int"), "status",
        "error_message", "metadata_json",
    ).select(*RAW_COLUMNS)


def apply_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Adds each column of `defaults` that df lacks, with its default value.

    Columns df already has keep their values, NULL included.
    """
    missing = [F.lit(v).alias(c) if not isinstance(v, Column) else v.alias(c)
               for c, v in defaults.items() if c not in df.columns]
    return df.select("*", *missing)


def cleaning_counts(events: DataFrame) -> DataFrame:
    """Records in, valid, kept, and removed as invalid or as repeats.

    One aggregation: the kept count is the number of distinct test_ids among
    valid records, since cleaning keeps one valid row per test_id.
    """
    valid = is_valid_record()
    agg = events.agg(
        F.count(F.lit(1)).alias("records_in"),
        F.count_if(valid).alias("valid_records"),
        F.count_distinct(F.when(valid, F.col("test_id"))).alias("records_cleaned"),
    )
    return agg.select(
        "records_in", "valid_records", "records_cleaned",
        (F.col("records_in") - F.col("valid_records")).alias("invalid_removed"),
        (F.col("valid_records") - F.col("records_cleaned")).alias("duplicates_removed"),
        (F.col("records_in") - F.col("records_cleaned")).alias("total_removed"),
    )


@dataclass
class TransformedBatch:
    """A cleaned, enriched and formatted batch, with its cleaning counts."""

    runs: DataFrame
    counts: DataFrame


def transform_batch(events: DataFrame) -> TransformedBatch:
    """Clean, enrich and format a batch; the flags are computed before the
    times become text."""
    enriched = enrich(clean_runs(events))
    runs = enriched.select(
        "test_id", "app_id", "scenario_id",
        format_wallclock("start_time").alias("start_time"),
        format_wallclock("end_time").alias("end_time"),
        "duration_ms", "status", "error_message", "metadata_json",
        "test_hour", "test_date", "duration_minutes", "is_critical_failure",
    )
    return TransformedBatch(runs=runs, counts=cleaning_counts(events))


# Expected-result SQL (DuckDB) stating what the cleaning operators return, over a
# view run_events. Tests compare the operators with it.

_ISO = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|[+-]\d{2}:\d{2})?$"


def duckdb_wallclock(c: str) -> str:
    """DuckDB expression parsing ISO text as parse_wallclock does."""
    return (f"(CASE WHEN regexp_matches({c}, '{_ISO}') THEN try_cast("
            f"regexp_extract({c}, '{_ISO}', 1) || ' ' || regexp_extract({c}, '{_ISO}', 2)"
            f" AS TIMESTAMP) END)")


IS_VALID_SQL = (
    "coalesce(test_id IS NOT NULL AND app_id IS NOT NULL AND scenario_id IS NOT NULL"
    " AND start_time IS NOT NULL AND end_time IS NOT NULL AND duration_ms IS NOT NULL"
    " AND status IS NOT NULL AND status IN ('passed', 'failed') AND duration_ms > 0"
    f" AND app_id > 0 AND {duckdb_wallclock('start_time')} IS NOT NULL"
    f" AND {duckdb_wallclock('end_time')} IS NOT NULL, false)"
)

VALIDATE_RECORDS_SQL = f"SELECT ingest_seq, test_id, {IS_VALID_SQL} AS is_valid FROM run_events"

FILTER_VALID_SQL = f"SELECT * FROM run_events WHERE {IS_VALID_SQL}"

PARSE_TIMESTAMPS_SQL = (
    f"SELECT ingest_seq, test_id, {duckdb_wallclock('start_time')} AS start_time,"
    f" {duckdb_wallclock('end_time')} AS end_time FROM run_events"
)

DEDUP_KEEP_FIRST_SQL = (
    "SELECT * EXCLUDE (_r) FROM (SELECT *, row_number() OVER"
    " (PARTITION BY test_id ORDER BY ingest_seq) AS _r FROM run_events"
    " WHERE test_id IS NOT NULL) WHERE _r = 1"
)

CLEAN_RUNS_SQL = (
    f"SELECT test_id, app_id, scenario_id, {duckdb_wallclock('start_time')} AS start_time,"
    f" {duckdb_wallclock('end_time')} AS end_time, duration_ms, status, error_message,"
    " metadata_json, ingest_seq, received_at FROM (SELECT *, row_number() OVER"
    f" (PARTITION BY test_id ORDER BY ingest_seq) AS _r FROM run_events WHERE {IS_VALID_SQL})"
    " WHERE _r = 1"
)

ENRICH_RUNS_SQL = (
    "SELECT *, CAST(hour(start_time) AS INTEGER) AS test_hour,"
    " CAST(start_time AS DATE) AS test_date,"
    " duration_ms / 60000::DOUBLE AS duration_minutes,"
    " (status = 'failed' AND duration_ms / 60000::DOUBLE > 5) AS is_critical_failure"
    f" FROM ({CLEAN_RUNS_SQL})"
)

FORMAT_TIMESTAMPS_SQL = (
    "SELECT test_id, strftime(start_time, '%Y-%m-%dT%H:%M:%S.%f') AS start_time,"
    " strftime(end_time, '%Y-%m-%dT%H:%M:%S.%f') AS end_time"
    f" FROM ({CLEAN_RUNS_SQL})"
)

PROJECT_RAW_SQL = (
    "SELECT test_id, app_id, scenario_id, start_time, end_time, duration_ms, status,"
    f" error_message, metadata_json FROM ({CLEAN_RUNS_SQL})"
)

TRANSFORM_BATCH_SQL = (
    "SELECT test_id, app_id, scenario_id,"
    " strftime(start_time, '%Y-%m-%dT%H:%M:%S.%f') AS start_time,"
    " strftime(end_time, '%Y-%m-%dT%H:%M:%S.%f') AS end_time, duration_ms, status,"
    " error_message, metadata_json, test_hour, test_date, duration_minutes,"
    f" is_critical_failure FROM ({ENRICH_RUNS_SQL})"
)

CLEANING_COUNTS_SQL = (
    "SELECT records_in, valid_records, records_cleaned,"
    " records_in - valid_records AS invalid_removed,"
    " valid_records - records_cleaned AS duplicates_removed,"
    " records_in - records_cleaned AS total_removed"
    f" FROM (SELECT count(*) AS records_in, count(*) FILTER (WHERE {IS_VALID_SQL})"
    " AS valid_records,"
    f" count(DISTINCT CASE WHEN {IS_VALID_SQL} THEN test_id END) AS records_cleaned"
    " FROM run_events)"
)

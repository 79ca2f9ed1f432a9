"""Schemas, column lists and fixed values of the run ledger."""

from pyspark.sql import types as T

STATUSES = ("passed", "failed")

# Columns a run record must carry before it can be loaded.
REQUIRED_COLUMNS = (
    "test_id", "app_id", "scenario_id", "start_time", "end_time", "duration_ms", "status",
)

# The nine columns the raw layer stores for a run, in table order.
RAW_COLUMNS = (
    "test_id", "app_id", "scenario_id", "start_time", "end_time", "duration_ms",
    "status", "error_message", "metadata_json",
)

RAW_TABLE_COLUMNS = RAW_COLUMNS + ("created_at",)

STAGING_COLUMNS = (
    "test_id", "app_id", "app_name", "scenario_id", "scenario_name", "start_time",
    "end_time", "duration_ms", "status", "error_message", "metadata_json", "created_at",
)

MART_MEASURES = (
    "total_tests", "passed_tests", "failed_tests", "uptime_percentage",
    "avg_duration_ms", "mttr_minutes", "rto_compliant",
)

MART_COLUMNS = ("metric_id", "app_id", "metric_date") + MART_MEASURES + ("created_at",)

APP_COLUMNS = (
    "app_id", "app_name", "rto_requirement_minutes", "is_critical", "owner_team",
    "description", "created_at", "updated_at",
)

MAX_STATUS_LENGTH = 50

RUN_EVENTS = T.StructType([
    T.StructField("test_id", T.StringType()),
    T.StructField("app_id", T.IntegerType()),
    T.StructField("scenario_id", T.IntegerType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("metadata_json", T.StringType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

RAW = T.StructType([
    T.StructField("test_id", T.StringType()),
    T.StructField("app_id", T.IntegerType()),
    T.StructField("scenario_id", T.IntegerType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("metadata_json", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

STAGING = T.StructType([
    T.StructField("test_id", T.StringType()),
    T.StructField("app_id", T.IntegerType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("scenario_id", T.IntegerType()),
    T.StructField("scenario_name", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("metadata_json", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

MART = T.StructType([
    T.StructField("metric_id", T.IntegerType()),
    T.StructField("app_id", T.IntegerType()),
    T.StructField("metric_date", T.DateType()),
    T.StructField("total_tests", T.IntegerType()),
    T.StructField("passed_tests", T.IntegerType()),
    T.StructField("failed_tests", T.IntegerType()),
    T.StructField("uptime_percentage", T.DecimalType(5, 2)),
    T.StructField("avg_duration_ms", T.IntegerType()),
    T.StructField("mttr_minutes", T.DecimalType(10, 2)),
    T.StructField("rto_compliant", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

APPS = T.StructType([
    T.StructField("app_id", T.IntegerType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("rto_requirement_minutes", T.IntegerType()),
    T.StructField("is_critical", T.BooleanType()),
    T.StructField("owner_team", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.IntegerType()),
    T.StructField("scenario_name", T.StringType()),
    T.StructField("scenario_description", T.StringType()),
    T.StructField("component_tested", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

RUN_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("body", T.StringType()),
])

APP_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("app_id", T.IntegerType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("rto_requirement_minutes", T.IntegerType()),
    T.StructField("is_critical", T.BooleanType()),
    T.StructField("owner_team", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
])

QUARANTINE = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("test_id", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# One row per arrival day that has been loaded.
LOADS = T.StructType([
    T.StructField("load_date", T.DateType()),
    T.StructField("received", T.LongType()),
    T.StructField("cleaned", T.LongType()),
    T.StructField("quarantined", T.LongType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("skipped", T.LongType()),
    T.StructField("staged", T.LongType()),
])

# Failure duration ranges in milliseconds per scenario id, inclusive; other
# scenario ids use GENERATOR_OTHER_FAILURE_MS and passed runs
# GENERATOR_PASSED_MS.
GENERATOR_FAILURE_MS = {
    1: (120_000, 600_000),
    2: (600_000, 1_800_000),
    3: (60_000, 300_000),
    4: (300_000, 1_200_000),
    5: (120_000, 600_000),
    6: (300_000, 900_000),
}
GENERATOR_OTHER_FAILURE_MS = (1_000, 30_000)
GENERATOR_PASSED_MS = (100, 5_000)
GENERATOR_FAILED_SHARE = 0.15

# The declared schema of each input table; tables are read with these, never
# with a schema inferred from the files.
INPUT_TABLES = {
    "run_events": RUN_EVENTS,
    "run_payloads": RUN_PAYLOADS,
    "loaded_runs": RAW,
    "apps": APPS,
    "scenarios": SCENARIOS,
    "app_changes": APP_CHANGES,
    "metric_history": MART,
}

# A run as the list of incidents keeps it.
INCIDENT_RUNS = T.StructType([
    T.StructField("test_id", T.StringType()),
    T.StructField("app_id", T.IntegerType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_date", T.DateType()),
])

# Failed runs between two passed ones, within an hour of an application.
FAILURE_STRETCHES = T.StructType([
    T.StructField("app_id", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("stretch", T.LongType()),
    T.StructField("first", T.StructType([
        T.StructField("at", T.TimestampNTZType()),
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("test_id", T.StringType()),
    ])),
    T.StructField("failed_runs", T.LongType()),
    T.StructField("closed_at", T.TimestampNTZType()),
    T.StructField("start_date", T.DateType()),
])

INCIDENTS = T.StructType([
    T.StructField("first_test_id", T.StringType()),
    T.StructField("app_id", T.IntegerType()),
    T.StructField("opened_at", T.TimestampNTZType()),
    T.StructField("failed_runs", T.LongType()),
    T.StructField("closed_at", T.TimestampNTZType()),
])

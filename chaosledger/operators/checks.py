"""Data-quality and constraint checks on incoming runs.

Parquet tables do not enforce NOT NULL, CHECK, primary or foreign keys, so
each rule is an operator that returns the rows breaking it. The loaders
run them before writing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaosledger.functions import duckdb_sql as dsql
from chaosledger.functions.ids import canonical_uuid, is_uuid
from chaosledger.functions.json import duplicate_keys_last_wins, is_json_text
from chaosledger.functions.timestamps import parse_wallclock
from chaosledger.operators.cleaning import CLEAN_RUNS_SQL, duckdb_wallclock
from chaosledger.schemas import MAX_STATUS_LENGTH, REQUIRED_COLUMNS, STATUSES


def quality_checks(batch: DataFrame) -> DataFrame:
    """One row of counts over a batch, repeats included, with a verdict.

    A NULL status counts as both null and invalid; a NULL duration as
    neither null nor invalid. The verdict is 'failed' for an empty batch,
    'warning' when any count is positive, else 'passed'. It never blocks a
    load.
    """
    counts = batch.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("app_id").isNull()).alias("null_app_ids"),
        F.count_if(F.col("status").isNull()).alias("null_status"),
        F.count_if(F.col("status").isNull() | ~F.col("status").isin(*STATUSES))
        .alias("invalid_status_values"),
        F.count_if(F.col("duration_ms") <= 0).alias("invalid_duration"),
    )
    issues = (F.col("null_app_ids") + F.col("null_status") + F.col("invalid_status_values")
              + F.col("invalid_duration"))
    return counts.select(
        "*", issues.alias("total_issues"),
        F.when(F.col("total_records") == 0, "failed")
        .when(issues > 0, "warning").otherwise("passed").alias("verdict"),
    )


def check_not_null(batch: DataFrame) -> DataFrame:
    """One row per incoming row and required column that is NULL."""
    flagged = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS]),
        lambda x: x.isNotNull())
    return (batch.select("ingest_seq", F.explode(flagged).alias("column_name")))


def check_domain(batch: DataFrame) -> DataFrame:
    """Incoming rows whose non-NULL status is not exactly an allowed value."""
    return (batch.filter(F.col("status").isNotNull() & ~F.col("status").isin(*STATUSES))
            .select("ingest_seq", "status"))


def keys_in(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose test id is among those of `keys`."""
    return rows.join(keys.select("test_id"), "test_id", "left_semi")


def check_unique(batch: DataFrame, raw: DataFrame) -> DataFrame:
    """Canonical test ids that arrive more than once or already exist in raw.

    Counts distinct arrivals per id with a partial aggregation, so a hot id
    costs one row per map task. Raw is first reduced to the batch's ids.
    """
    ids = (batch.filter(is_uuid("test_id"))
           .select(canonical_uuid("test_id", validated=True).alias("test_id"), "ingest_seq"))
    per_id = ids.groupBy("test_id").agg(F.count_distinct("ingest_seq").alias("deliveries"))
    in_raw = (keys_in(raw.select("test_id"), per_id).select(F.col("test_id").alias("_raw_id"))
              .distinct().withColumn("in_raw", F.lit(True)))
    joined = per_id.join(in_raw, per_id.test_id == in_raw._raw_id, "left")
    return (joined.select("test_id", "deliveries",
                          F.coalesce("in_raw", F.lit(False)).alias("in_raw"))
            .filter((F.col("deliveries") > 1) | F.col("in_raw")))


def check_foreign_keys(batch: DataFrame, apps: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Incoming rows whose non-NULL app or scenario id has no dimension row."""
    app_ids = apps.select(F.col("app_id").alias("_app"), F.lit(True).alias("_has_app"))
    scen_ids = scenarios.select(F.col("scenario_id").alias("_scen"),
                                 F.lit(True).alias("_has_scen"))
    j = (batch.select("ingest_seq", "app_id", "scenario_id")
         .join(app_ids, F.col("app_id") == F.col("_app"), "left")
         .join(scen_ids, F.col("scenario_id") == F.col("_scen"), "left"))
    bad_app = F.col("app_id").isNotNull() & F.col("_has_app").isNull()
    bad_scen = F.col("scenario_id").isNotNull() & F.col("_has_scen").isNull()
    return (j.filter(bad_app | bad_scen).select(
        "ingest_seq", "app_id", "scenario_id",
        F.when(bad_app & bad_scen, "both").when(bad_app, "app").otherwise("scenario")
        .alias("missing")))


def check_types(batch: DataFrame) -> DataFrame:
    """One row per incoming row and column whose non-NULL value raw's types
    refuse: a test_id that is not a UUID, metadata that is not JSON, a status
    over 50 characters, or a time that does not parse."""
    spark = batch.sparkSession
    with duplicate_keys_last_wins(spark):
        rules = [
            ("test_id", ~is_uuid("test_id")),
            ("metadata_json", ~is_json_text("metadata_json")),
            ("status", F.length("status") > MAX_STATUS_LENGTH),
            ("start_time", F.col("start_time").isNotNull()
             & parse_wallclock("start_time").isNull()),
            ("end_time", F.col("end_time").isNotNull() & parse_wallclock("end_time").isNull()),
        ]
        flagged = F.filter(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                      for name, cond in rules]),
            lambda x: x.isNotNull())
        return batch.select("ingest_seq", F.explode(flagged).alias("column_name"))


RESEND_COLUMNS = (
    "app_id", "scenario_id", "start_time", "end_time", "duration_ms", "status",
    "error_message", "metadata_json",
)


def resend_conflicts(batch: DataFrame) -> DataFrame:
    """Test ids delivered more than once with different content.

    Content is the struct of the eight run columns; distinct counting of a
    struct compares its fields exactly, with NULL equal to NULL. Only runs
    with several rows are compared.
    """
    content = F.struct(*[F.col(c) for c in RESEND_COLUMNS])
    repeated = (batch.filter(F.col("test_id").isNotNull()).groupBy("test_id")
                .agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1"))
    per_id = keys_in(batch, repeated).groupBy("test_id").agg(
        F.count_distinct("ingest_seq").alias("deliveries"),
        F.count_distinct(content).alias("versions"),
        F.min("ingest_seq").alias("first_ingest_seq"),
    )
    return per_id.filter(F.col("versions") > 1)


def unmapped_dimensions(staged: DataFrame) -> DataFrame:
    """Counts of staged rows without an application and without a scenario name."""
    return staged.agg(
        F.count(F.lit(1)).alias("rows_staged"),
        F.count_if(F.col("app_name").isNull()).alias("unmapped_apps"),
        F.count_if(F.col("scenario_name").isNull()).alias("unmapped_scenarios"),
    )


# Expected-result SQL (DuckDB) over views run_events, loaded_runs, apps, scenarios.

_ISSUES = "null_app_ids + null_status + invalid_status_values + invalid_duration"

QUALITY_CHECKS_SQL = (
    f"SELECT *, {_ISSUES} AS total_issues, CASE WHEN total_records = 0 THEN 'failed'"
    f" WHEN {_ISSUES} > 0 THEN 'warning' ELSE 'passed' END AS verdict FROM ("
    "SELECT count(*) AS total_records,"
    " count(*) FILTER (WHERE app_id IS NULL) AS null_app_ids,"
    " count(*) FILTER (WHERE status IS NULL) AS null_status,"
    " count(*) FILTER (WHERE status IS NULL OR status NOT IN ('passed', 'failed'))"
    " AS invalid_status_values,"
    " count(*) FILTER (WHERE duration_ms <= 0) AS invalid_duration FROM run_events)"
)

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT ingest_seq, '{c}' AS column_name FROM run_events WHERE {c} IS NULL"
    for c in REQUIRED_COLUMNS)

CHECK_DOMAIN_SQL = (
    "SELECT ingest_seq, status FROM run_events"
    " WHERE status IS NOT NULL AND status NOT IN ('passed', 'failed')"
)

CHECK_UNIQUE_SQL = (
    f"SELECT g.test_id, g.deliveries, r.test_id IS NOT NULL AS in_raw FROM ("
    f"SELECT {dsql.canonical_uuid('test_id')} AS test_id, count(DISTINCT ingest_seq)"
    f" AS deliveries FROM run_events WHERE {dsql.is_uuid('test_id')} GROUP BY 1) g"
    " LEFT JOIN (SELECT DISTINCT test_id FROM loaded_runs) r ON g.test_id = r.test_id"
    " WHERE g.deliveries > 1 OR r.test_id IS NOT NULL"
)

CHECK_FOREIGN_KEYS_SQL = (
    "SELECT ingest_seq, app_id, scenario_id, CASE WHEN ba AND bs THEN 'both' WHEN ba"
    " THEN 'app' ELSE 'scenario' END AS missing FROM (SELECT e.ingest_seq, e.app_id,"
    " e.scenario_id, (e.app_id IS NOT NULL AND a.app_id IS NULL) AS ba,"
    " (e.scenario_id IS NOT NULL AND s.scenario_id IS NULL) AS bs FROM run_events e"
    " LEFT JOIN apps a ON e.app_id = a.app_id"
    " LEFT JOIN scenarios s ON e.scenario_id = s.scenario_id) WHERE ba OR bs"
)

RESEND_CONFLICTS_SQL = (
    "SELECT * FROM (SELECT test_id, count(DISTINCT ingest_seq) AS deliveries,"
    " count(DISTINCT {'a': app_id, 'b': scenario_id, 'c': start_time, 'd': end_time,"
    " 'e': duration_ms, 'f': status, 'g': error_message, 'h': metadata_json}) AS versions,"
    " min(ingest_seq) AS first_ingest_seq FROM run_events WHERE test_id IS NOT NULL"
    " GROUP BY test_id) WHERE versions > 1"
)

UNMAPPED_DIMENSIONS_SQL = (
    "SELECT count(*) AS rows_staged, count(*) FILTER (WHERE a.app_id IS NULL)"
    " AS unmapped_apps, count(*) FILTER (WHERE s.scenario_id IS NULL) AS unmapped_scenarios"
    f" FROM ({CLEAN_RUNS_SQL}) c LEFT JOIN apps a ON c.app_id = a.app_id"
    " LEFT JOIN scenarios s ON c.scenario_id = s.scenario_id"
)

CHECK_TYPES_SQL = " UNION ALL ".join([
    "SELECT ingest_seq, 'metadata_json' AS column_name FROM run_events"
    " WHERE metadata_json IS NOT NULL AND NOT json_valid(metadata_json)",
    f"SELECT ingest_seq, 'test_id' FROM run_events"
    f" WHERE test_id IS NOT NULL AND NOT {dsql.is_uuid('test_id')}",
    "SELECT ingest_seq, 'status' FROM run_events WHERE length(status) > 50",
    f"SELECT ingest_seq, 'start_time' FROM run_events"
    f" WHERE start_time IS NOT NULL AND {duckdb_wallclock('start_time')} IS NULL",
    f"SELECT ingest_seq, 'end_time' FROM run_events"
    f" WHERE end_time IS NOT NULL AND {duckdb_wallclock('end_time')} IS NULL",
])


def quarantine_summary(flagged: DataFrame) -> DataFrame:
    """Rows a loader would quarantine, per arrival date and reason, from a
    flagged batch (see chaosledger.plans.loading.flag_batch)."""
    rejected = flagged.filter(F.col("_reason").isNotNull())
    return rejected.groupBy(F.col("_day").alias("received_date"),
                            F.col("_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_received_id").alias("distinct_test_ids"))

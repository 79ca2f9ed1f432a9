"""The layers as tables of a catalog namespace, for SQL users.

Each table is an external Parquet table over the store's folder, or over a
given file of history, so SQL and DataFrame jobs read and write the same files
and nothing is copied. Statements run for their effect, such as INSERT ...
SELECT, go through `execute`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chaosledger.plans.store import LAYOUT, LayerStore

# What each table holds, stored as the table's comment.
TABLE_COMMENTS = {
    "apps": "Applications under test with their recovery-time objective",
    "scenarios": "Fault scenarios that tests inject",
    "raw": "Run results as loaded, one row per run",
    "staging": "Runs with application and scenario names, first version kept",
    "mart": "Daily uptime, MTTR and RTO compliance per application",
    "quarantine": "Incoming rows rejected by the loaders, with a reason",
    "journal": "Completed steps of daily runs",
    "loads": "Arrival days that have been loaded, with counts",
}

NAMESPACE_COMMENT = "Failure-injection test runs and their reliability metrics"


def _columns(schema: StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def _location(spark: SparkSession, qualified: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").filter(
        "col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else ""


def namespace_for(store: LayerStore) -> str:
    """A namespace name of the store's own, from its folder name."""
    return "ledger_" + "".join(ch if ch.isalnum() else "_" for ch in store.root.split("/")[-1])


def create_tables(spark: SparkSession, store: LayerStore, database: str = "ledger",
                  files: dict | None = None) -> list:
    """Create the namespace and every layer table if absent, with comments,
    over the store's folders; partitions already on disk are registered.
    `files` maps tables to files of history that are registered where they lie.
    A table that exists over another folder is an error rather than being
    silently reused. Returns the qualified table names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} COMMENT '{NAMESPACE_COMMENT}'")
    names = []
    for name, (schema, part, _) in LAYOUT.items():
        path, columns = store.path(name), _columns(store._stored_schema(name))
        if name in (files or {}):
            path, columns, part = files[name], _columns(schema), None
        else:
            store.create(name)
        partitioned = f" PARTITIONED BY ({part})" if part else ""
        qualified = f"{database}.{name}"
        if spark.catalog.tableExists(qualified):
            where = _location(spark, qualified).rstrip("/")
            if not where.endswith(path.rstrip("/")):
                raise ValueError(f"{qualified} already exists over {where}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}) USING parquet"
            f"{partitioned} LOCATION '{path}' COMMENT '{TABLE_COMMENTS[name]}'")
        if part:
            spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        names.append(qualified)
    return names


def execute(spark: SparkSession, statement: str, args: dict | None = None) -> DataFrame:
    """Run a statement for its effect, with named parameters bound as typed
    literals; returns what Spark returns for it."""
    return spark.sql(statement, args=args or {})


# Stage the raw rows ingested on :day that staging lacks, with the current
# names; the partition column comes last, as the table declares it.
STAGE_DAY_INSERT = """
INSERT INTO {db}.staging
SELECT r.test_id, r.app_id, a.app_name, r.scenario_id, s.scenario_name, r.start_time,
       r.end_time, r.duration_ms, r.status, r.error_message, r.metadata_json,
       CAST(:staged_at AS TIMESTAMP_NTZ), CAST(r.start_time AS DATE)
FROM {db}.raw r
LEFT JOIN {db}.apps a ON r.app_id = a.app_id
LEFT JOIN {db}.scenarios s ON r.scenario_id = s.scenario_id
WHERE r.created_at >= :day AND r.created_at < :day + INTERVAL 1 DAY
  AND NOT EXISTS (SELECT 1 FROM {db}.staging g WHERE g.test_id = r.test_id)
"""


# Expected-result SQL (DuckDB): the tables create_tables registers over the files
# of loaded_runs, metric_history, apps and scenarios and over a new store.
CREATE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{TABLE_COMMENTS[name]}' AS comment, {count}"
    " AS record_count" for name, count in [
        ("raw", "(SELECT count(*) FROM loaded_runs)"),
        ("staging", "0"), ("loads", "0"),
        ("mart", "(SELECT count(*) FROM metric_history)"),
        ("quarantine", "0"), ("apps", "(SELECT count(*) FROM apps)"),
        ("scenarios", "(SELECT count(*) FROM scenarios)"), ("journal", "0")])

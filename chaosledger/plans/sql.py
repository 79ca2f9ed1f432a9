"""Parameterised SQL over the layer tables.

Statements refer to tables as {raw}, {staging}, {mart}, {apps} and
{scenarios}, which Spark binds to DataFrames, and to values with named
markers (:name), which Spark passes as typed literals, so values are never
pasted into the text.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# Failed runs per application since a date, with the longest recovery.
FAILED_RUNS_SINCE = """
SELECT r.app_id, a.app_name, count(*) AS failed_runs, max(r.duration_ms) AS longest_ms
FROM {raw} r LEFT JOIN {apps} a ON r.app_id = a.app_id
WHERE r.status = :status AND r.start_time >= :since
GROUP BY r.app_id, a.app_name
"""

FAILED_RUNS_SINCE_ARGS = {"status": "failed", "since": dt.datetime(1970, 1, 1)}


def run_sql(spark: SparkSession, tables: dict, statement: str | None = None,
            args: dict | None = None) -> DataFrame:
    """Run `statement` with `args` over `tables` (name -> DataFrame)."""
    if statement is None:
        statement, args = FAILED_RUNS_SINCE, dict(FAILED_RUNS_SINCE_ARGS)
    return spark.sql(statement, args=args or {}, **tables)

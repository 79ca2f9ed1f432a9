"""Incidents: applications that fail several runs in a row.

An application's runs are cut into stretches, each with the failed runs between
two passed ones. Stretches are found within an hour, so that no task holds an
application's whole history and a late run changes one hour only. Those that
reach over the end of an hour are joined afterwards.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaosledger.operators.cleaning import CLEAN_RUNS_SQL


def failure_stretches(runs: DataFrame, min_failures: int) -> DataFrame:
    """Stretches of failed runs within an hour, numbered from 0.

    closed_at is the start of the passed run that ends the stretch, if any does
    within the hour. Number 0 is always there, even without a failed run, as it
    can end a stretch of earlier hours. Of those with both ends within the hour
    only the ones with at least min_failures runs are kept.
    """
    hour = ["app_id", "start_date", "hour"]
    before = Window.partitionBy(*hour).orderBy("start_time", "ingest_seq").rowsBetween(Window.unboundedPreceding, -1)
    failed, passed = F.col("status") == "failed", F.col("status") == "passed"
    stretches = (runs.select("*", F.to_date("start_time").alias("start_date"), F.hour("start_time").alias("hour"))
                 .withColumn("stretch", F.count_if(passed).over(before)).groupBy(*hour, "stretch")
                 .agg(F.min(F.when(failed, F.struct(F.col("start_time").alias("at"), "ingest_seq", "test_id"))).alias("first"),
                      F.count_if(failed).alias("failed_runs"), F.max(F.when(passed, F.col("start_time"))).alias("closed_at")))
    return stretches.filter((F.col("stretch") == 0) | F.col("closed_at").isNull() | (F.col("failed_runs") >= min_failures))


def incidents(stretches: DataFrame, min_failures: int) -> DataFrame:
    """One row per unbroken series of at least min_failures failed runs.

    closed_at is the start of the passed run that ended it, NULL while it lasts.
    """
    whole = (F.col("stretch") > 0) & F.col("closed_at").isNotNull()
    by_hour = Window.partitionBy("app_id").orderBy("start_date", "hour", "stretch")
    opens = F.lag(F.col("closed_at").isNotNull(), 1, True).over(by_hour)
    joined = (stretches.filter(~whole).withColumn("opens", opens)
              .withColumn("series", F.count_if("opens").over(by_hour)).groupBy("app_id", "series")
              .agg(F.min("first").alias("first"), F.sum("failed_runs").alias("failed_runs"), F.max("closed_at").alias("closed_at")))
    columns = ["app_id", "first", "failed_runs", "closed_at"]
    return (stretches.filter(whole).select(*columns).union(joined.select(*columns))
            .filter(F.col("failed_runs") >= min_failures)
            .select(F.col("first.test_id").alias("first_test_id"), "app_id", F.col("first.at").alias("opened_at"),
                    "failed_runs", "closed_at"))


# Expected-result SQL (DuckDB) over view run_events, for incidents of at least three runs.
LIVE_INCIDENTS_SQL = (
    "WITH r AS (SELECT *, count(*) FILTER (WHERE status = 'passed') OVER (PARTITION BY app_id ORDER BY start_time, ingest_seq"
    f" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS series FROM ({CLEAN_RUNS_SQL}))"
    " SELECT arg_min(test_id, (start_time, ingest_seq)) FILTER (WHERE status = 'failed') AS first_test_id, app_id,"
    " min(start_time) FILTER (WHERE status = 'failed') AS opened_at, count(*) FILTER (WHERE status = 'failed') AS failed_runs,"
    " max(start_time) FILTER (WHERE status = 'passed') AS closed_at FROM r GROUP BY app_id, series"
    " HAVING count(*) FILTER (WHERE status = 'failed') >= 3"
)

"""Daily metrics per application and the mart rows made from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaosledger.functions.rounding import round2_half_even

# A day is compliant when its rounded uptime reaches this percentage. The
# application's RTO is not part of the rule.
COMPLIANT_UPTIME = 99.0


def daily_metrics(runs: DataFrame, *also: str) -> DataFrame:
    """Per (test_date, app_id) of runs with parsed times: counts, mean and
    maximum duration, MTTR, uptime and compliance. `also` names further
    columns to group by.

    Uptime is passed / total * 100 and MTTR the mean failed duration in
    minutes, both rounded half to even at two decimals; MTTR is 0 when no
    run failed. Means are taken over integer sums, so they do not depend on
    partitioning. Rows with a NULL date or app id are left out.
    """
    failed = F.col("status") == "failed"
    keyed = runs.select(
        F.to_date("start_time").alias("test_date"), "app_id", *also, "status", "duration_ms",
    ).filter(F.col("test_date").isNotNull() & F.col("app_id").isNotNull())
    agg = keyed.groupBy("test_date", "app_id", *also).agg(
        F.count("status").alias("total_tests"),
        F.count_if(F.col("status") == "passed").alias("passed_tests"),
        F.count_if(failed).alias("failed_tests"),
        F.sum(F.col("duration_ms").cast("long")).alias("_duration_sum"),
        F.count("duration_ms").alias("_duration_n"),
        F.max("duration_ms").alias("max_duration_ms"),
        F.sum(F.when(failed, F.col("duration_ms").cast("long"))).alias("_failed_sum"),
    )
    failed_mean_ms = F.try_divide(F.col("_failed_sum").cast("double"), F.col("failed_tests"))
    uptime = round2_half_even(
        F.try_divide(F.col("passed_tests").cast("double"), F.col("total_tests")) * 100)
    return agg.select(
        "test_date", "app_id", *also, "total_tests", "passed_tests", "failed_tests",
        F.try_divide(F.col("_duration_sum").cast("double"), F.col("_duration_n"))
        .alias("avg_duration_ms"),
        "max_duration_ms",
        F.coalesce(round2_half_even(failed_mean_ms / 60000), F.lit(0.0)).alias("mttr_minutes"),
        uptime.alias("uptime_percentage"),
        (uptime >= COMPLIANT_UPTIME).alias("rto_compliant"),
    )


def project_metrics(metrics: DataFrame) -> DataFrame:
    """Mart rows from daily metrics: the date becomes metric_date, the mean
    duration is truncated toward zero, and the maximum is dropped."""
    return metrics.select(
        F.col("app_id").cast("int").alias("app_id"),
        F.col("test_date").alias("metric_date"),
        F.col("total_tests").cast("int").alias("total_tests"),
        F.col("passed_tests").cast("int").alias("passed_tests"),
        F.col("failed_tests").cast("int").alias("failed_tests"),
        F.col("uptime_percentage").cast("decimal(5,2)").alias("uptime_percentage"),
        F.col("avg_duration_ms").cast("int").alias("avg_duration_ms"),
        F.col("mttr_minutes").cast("decimal(10,2)").alias("mttr_minutes"),
        F.col("rto_compliant").alias("rto_compliant"),
    )


def metrics_summary(metrics: DataFrame) -> DataFrame:
    """One row: unweighted mean uptime (0 when empty), compliant and total rows."""
    return metrics.agg(
        F.coalesce(F.avg("uptime_percentage").cast("double"), F.lit(0.0)).alias("avg_uptime"),
        F.count_if(F.col("rto_compliant")).alias("compliant_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


# Expected-result SQL (DuckDB) for the metrics over a view run_events.

def daily_metrics_sql(runs_sql: str) -> str:
    """DuckDB SQL of daily_metrics over the clean runs that runs_sql gives."""
    uptime = ("round_even(count(*) FILTER (WHERE status = 'passed')::DOUBLE"
              " / count(status) * 100 * 100, 0) / 100")
    return (
        "SELECT CAST(start_time AS DATE) AS test_date, app_id,"
        " count(status) AS total_tests,"
        " count(*) FILTER (WHERE status = 'passed') AS passed_tests,"
        " count(*) FILTER (WHERE status = 'failed') AS failed_tests,"
        " sum(duration_ms)::DOUBLE / count(duration_ms) AS avg_duration_ms,"
        " max(duration_ms) AS max_duration_ms,"
        " coalesce(round_even((sum(duration_ms) FILTER (WHERE status = 'failed'))::DOUBLE"
        " / count(*) FILTER (WHERE status = 'failed') / 60000 * 100, 0) / 100, 0.0)"
        " AS mttr_minutes,"
        f" {uptime} AS uptime_percentage, {uptime} >= 99.0 AS rto_compliant"
        f" FROM ({runs_sql}) WHERE start_time IS NOT NULL AND app_id IS NOT NULL"
        " GROUP BY 1, 2"
    )


def project_metrics_sql(metrics_sql: str) -> str:
    """DuckDB SQL of project_metrics over the daily metrics metrics_sql gives."""
    return (
        "SELECT CAST(app_id AS INTEGER) AS app_id, test_date AS metric_date,"
        " CAST(total_tests AS INTEGER) AS total_tests,"
        " CAST(passed_tests AS INTEGER) AS passed_tests,"
        " CAST(failed_tests AS INTEGER) AS failed_tests,"
        " CAST(uptime_percentage AS DECIMAL(5,2)) AS uptime_percentage,"
        " CAST(trunc(avg_duration_ms) AS INTEGER) AS avg_duration_ms,"
        " CAST(mttr_minutes AS DECIMAL(10,2)) AS mttr_minutes, rto_compliant"
        f" FROM ({metrics_sql})"
    )


def _clean_sql() -> str:
    from chaosledger.operators.cleaning import CLEAN_RUNS_SQL
    return CLEAN_RUNS_SQL


DAILY_METRICS_SQL = daily_metrics_sql(_clean_sql())

PROJECT_METRICS_SQL = project_metrics_sql(DAILY_METRICS_SQL)

METRICS_SUMMARY_SQL = (
    "SELECT coalesce(avg(uptime_percentage), 0.0) AS avg_uptime,"
    " count(*) FILTER (WHERE rto_compliant) AS compliant_rows, count(*) AS total_rows"
    f" FROM ({DAILY_METRICS_SQL})"
)

"""Reports over the daily mart and the raw layer.

The mart holds one row per application and day, so these reports read a
table whose size is bounded by applications times days. Spark chooses how to
join dimension tables by their measured size.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaosledger.functions import duckdb_sql as dsql
from chaosledger.functions.rounding import percent_half_up, ratio_half_up

# Report windows reach back this many days before the reporting date; with
# the date itself that makes eight dates, and later dates are kept too.
RECENT_DAYS = 7


def report_daily_uptime(mart: DataFrame, apps: DataFrame) -> DataFrame:
    """Each mart row with its application name, newest date first."""
    names = apps.select("app_id", "app_name")
    return (mart.join(names, "app_id", "left")
            .select("app_id", "app_name", "metric_date", "total_tests", "passed_tests",
                    "failed_tests", "uptime_percentage", "rto_compliant")
            .orderBy(F.desc("metric_date"), F.asc("app_id")))


def report_rto_compliance(mart: DataFrame, apps: DataFrame) -> DataFrame:
    """Compliant and non-compliant days per application attributes, best first.

    Mart rows of unknown applications form one group of NULL attributes. A
    NULL compliance flag counts only in the denominator.
    """
    attrs = apps.select("app_id", "app_name", "rto_requirement_minutes", "is_critical")
    joined = mart.join(attrs, "app_id", "left")
    agg = joined.groupBy("app_name", "rto_requirement_minutes", "is_critical").agg(
        F.sum("total_tests").cast("bigint").alias("total_tests_all_time"),
        F.count_if(F.col("rto_compliant")).alias("compliant_days"),
        F.count_if(~F.col("rto_compliant")).alias("non_compliant_days"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return (agg.select("app_name", "rto_requirement_minutes", "is_critical",
                       "total_tests_all_time", "compliant_days", "non_compliant_days",
                       percent_half_up("compliant_days", "_rows").alias("compliance_percentage"))
            .orderBy(F.desc_nulls_first("compliance_percentage")))


def report_scenario_stats(raw: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per scenario: run count, mean duration, pass and fail counts and
    success rate over all raw runs, most tested first."""
    attrs = scenarios.select("scenario_id", "scenario_name", "component_tested")
    joined = raw.select("scenario_id", "duration_ms", "status").join(attrs, "scenario_id", "left")
    agg = joined.groupBy("scenario_name", "component_tested").agg(
        F.count(F.lit(1)).alias("test_count"),
        F.sum(F.col("duration_ms").cast("long")).alias("_duration_sum"),
        F.count("duration_ms").alias("_duration_n"),
        F.count_if(F.col("status") == "passed").alias("passed_count"),
        F.count_if(F.col("status") == "failed").alias("failed_count"),
    )
    return (agg.select(
        "scenario_name", "component_tested", "test_count",
        ratio_half_up("_duration_sum", "_duration_n").alias("avg_duration_ms"),
        ratio_half_up(F.col("_duration_sum"), F.col("_duration_n") * 60000)
        .alias("avg_duration_minutes"),
        "passed_count", "failed_count",
        percent_half_up("passed_count", "test_count").alias("success_rate"),
    ).orderBy(F.desc("test_count")))


def report_weekly_trend(mart: DataFrame, as_of) -> DataFrame:
    """Per mart date from as_of - 7 days on: summed runs, passes and
    failures with test-weighted uptime, newest first."""
    recent = mart.filter(F.col("metric_date") >= F.date_sub(F.lit(as_of), RECENT_DAYS))
    agg = recent.groupBy("metric_date").agg(
        F.sum("total_tests").cast("bigint").alias("total_tests_per_day"),
        F.sum("passed_tests").cast("bigint").alias("total_passed_per_day"),
        F.sum("failed_tests").cast("bigint").alias("total_failed_per_day"),
    )
    return (agg.select("*", percent_half_up("total_passed_per_day", "total_tests_per_day")
                       .alias("overall_uptime_percentage"))
            .orderBy(F.desc("metric_date")))


def avg_mttr_by_app(mart: DataFrame) -> DataFrame:
    """Per application, the unrounded mean of daily MTTR; failure-free days
    count as zero and NULL values are skipped."""
    return mart.groupBy("app_id").agg(
        (F.sum("mttr_minutes") / F.count("mttr_minutes")).cast("double").alias("avg_mttr"))


def recent_rto_status(mart: DataFrame, as_of) -> DataFrame:
    """Compliance flags for every mart date from as_of - 7 days on."""
    return (mart.filter(F.col("metric_date") >= F.date_sub(F.lit(as_of), RECENT_DAYS))
            .select("app_id", "metric_date", "rto_compliant"))


def uptime_history(mart: DataFrame) -> DataFrame:
    """Every application's daily uptime, newest date first."""
    return (mart.select("app_id", "metric_date", "uptime_percentage")
            .orderBy(F.desc("metric_date"), F.asc("app_id")))


def latest_metrics(mart: DataFrame, n: int = 10) -> DataFrame:
    """The n newest mart rows; a top-n report."""
    return mart.orderBy(F.desc("metric_date"), F.asc("app_id")).limit(n)


def recent_failures(staged: DataFrame, scenarios: DataFrame, n: int = 50) -> DataFrame:
    """The n most recent failed staged runs; a top-n report."""
    names = scenarios.select("scenario_id", "scenario_name")
    failed = staged.filter(F.col("status") == "failed").select(
        "test_id", "app_id", "scenario_id", "start_time", "duration_ms", "error_message")
    return (failed.join(names, "scenario_id", "left")
            .select("test_id", "app_id", "scenario_name", "start_time", "duration_ms",
                    "error_message")
            .orderBy(F.desc_nulls_first("start_time"), F.asc("test_id"))
            .limit(n))


def team_compliance(mart: DataFrame, apps: DataFrame) -> DataFrame:
    """Per owning team: applications, mart days and the compliant share."""
    teams = apps.select("app_id", "owner_team")
    agg = mart.join(teams, "app_id", "inner").groupBy("owner_team").agg(
        F.count_distinct("app_id").alias("apps_count"),
        F.count(F.lit(1)).alias("mart_rows"),
        F.count_if(F.col("rto_compliant")).alias("compliant_rows"),
    )
    return agg.select("*", percent_half_up("compliant_rows", "mart_rows")
                      .alias("compliance_percentage"))


def rolling_uptime_7d(mart: DataFrame, days: int = 7) -> DataFrame:
    """Per mart row, test-weighted uptime over the trailing `days` calendar
    days of the same application, the row's own date included.

    A range frame over the day number, so missing days add nothing. The
    window partitions by application; each partition holds one row per day.
    """
    day = F.unix_date("metric_date")
    w = Window.partitionBy("app_id").orderBy(day).rangeBetween(-(days - 1), 0)
    rolled = mart.select(
        "app_id", "metric_date",
        F.count(F.lit(1)).over(w).alias("days_in_window"),
        F.sum("total_tests").over(w).cast("bigint").alias("tests_7d"),
        F.sum("passed_tests").over(w).cast("bigint").alias("passed_7d"),
    )
    return rolled.select("*", percent_half_up("passed_7d", "tests_7d").alias("uptime_7d"))


def compliance_streaks(mart: DataFrame) -> DataFrame:
    """Per application, its longest run of consecutive compliant days.

    Gaps-and-islands: compliant days minus their rank within the
    application give one constant per unbroken run of dates. Ties go to the
    earliest streak; an application with no compliant day gets 0.
    """
    good = mart.filter(F.col("rto_compliant")).select("app_id", "metric_date").distinct()
    rank = F.row_number().over(Window.partitionBy("app_id").orderBy("metric_date"))
    islands = good.select("app_id", "metric_date",
                          (F.unix_date("metric_date") - rank).alias("_island"))
    streaks = islands.groupBy("app_id", "_island").agg(
        F.count(F.lit(1)).cast("int").alias("length"),
        F.min("metric_date").alias("streak_start"),
        F.max("metric_date").alias("streak_end"),
    )
    best = streaks.groupBy("app_id").agg(
        F.min_by(F.struct("length", "streak_start", "streak_end"),
                 F.struct(-F.col("length"), F.col("streak_start"))).alias("b"))
    apps = mart.select("app_id").distinct()
    return apps.join(best, "app_id", "left").select(
        "app_id",
        F.coalesce(F.col("b.length"), F.lit(0)).alias("longest_streak"),
        F.col("b.streak_start").alias("streak_start"),
        F.col("b.streak_end").alias("streak_end"),
    )


def monthly_uptime_rollup(mart: DataFrame) -> DataFrame:
    """Test-weighted uptime per (application, month), per month, and overall."""
    monthly = mart.select("app_id", F.trunc("metric_date", "month").alias("month"),
                          "total_tests", "passed_tests")
    agg = monthly.rollup("month", "app_id").agg(
        F.sum("total_tests").cast("bigint").alias("tests"),
        F.sum("passed_tests").cast("bigint").alias("passed"),
        F.grouping_id().alias("_level"),
    )
    # Rollup on (month, app_id) gives per pair, per month and overall rows;
    # its application-only level does not exist, which is what is wanted.
    return agg.select("app_id", "month", "tests", "passed",
                      percent_half_up("passed", "tests").alias("uptime_percentage"))


def default_as_of(mart: DataFrame) -> dt.date:
    """The reporting date when none is given: the mart's newest date."""
    return mart.agg(F.max("metric_date")).first()[0]


# Expected-result SQL (DuckDB) over views metric_history, apps, loaded_runs and
# scenarios. The reporting date is the mart's newest date.

_AS_OF = "(SELECT max(metric_date) FROM metric_history)"

REPORT_DAILY_UPTIME_SQL = (
    "SELECT m.app_id, a.app_name, m.metric_date, m.total_tests, m.passed_tests,"
    " m.failed_tests, m.uptime_percentage, m.rto_compliant FROM metric_history m"
    " LEFT JOIN apps a ON m.app_id = a.app_id ORDER BY m.metric_date DESC, m.app_id"
)

REPORT_RTO_COMPLIANCE_SQL = (
    "SELECT app_name, rto_requirement_minutes, is_critical, total_tests_all_time,"
    " compliant_days, non_compliant_days,"
    f" {dsql.half_up('compliant_days', 'n', 100, 5)} AS compliance_percentage FROM ("
    "SELECT a.app_name, a.rto_requirement_minutes, a.is_critical,"
    " CAST(sum(m.total_tests) AS BIGINT) AS total_tests_all_time,"
    " count(*) FILTER (WHERE m.rto_compliant) AS compliant_days,"
    " count(*) FILTER (WHERE NOT m.rto_compliant) AS non_compliant_days, count(*) AS n"
    " FROM metric_history m LEFT JOIN apps a ON m.app_id = a.app_id GROUP BY 1, 2, 3)"
)

REPORT_SCENARIO_STATS_SQL = (
    "SELECT scenario_name, component_tested, test_count,"
    f" {dsql.half_up('total_ms', 'n_ms')} AS avg_duration_ms,"
    f" {dsql.half_up('total_ms', 'n_ms * 60000')} AS avg_duration_minutes,"
    " passed_count, failed_count,"
    f" {dsql.half_up('passed_count', 'test_count', 100, 5)} AS success_rate FROM ("
    "SELECT s.scenario_name, s.component_tested, count(*) AS test_count,"
    " sum(r.duration_ms) AS total_ms, count(r.duration_ms) AS n_ms,"
    " count(*) FILTER (WHERE r.status = 'passed') AS passed_count,"
    " count(*) FILTER (WHERE r.status = 'failed') AS failed_count FROM loaded_runs r"
    " LEFT JOIN scenarios s ON r.scenario_id = s.scenario_id GROUP BY 1, 2)"
)

REPORT_WEEKLY_TREND_SQL = (
    "SELECT metric_date, total_tests_per_day, total_passed_per_day, total_failed_per_day,"
    f" {dsql.half_up('total_passed_per_day', 'total_tests_per_day', 100, 5)}"
    " AS overall_uptime_percentage FROM (SELECT metric_date,"
    " CAST(sum(total_tests) AS BIGINT) AS total_tests_per_day,"
    " CAST(sum(passed_tests) AS BIGINT) AS total_passed_per_day,"
    " CAST(sum(failed_tests) AS BIGINT) AS total_failed_per_day FROM metric_history"
    f" WHERE metric_date >= {_AS_OF} - INTERVAL 7 DAY GROUP BY metric_date)"
)

AVG_MTTR_BY_APP_SQL = (
    "SELECT app_id, CAST(sum(mttr_minutes) AS DOUBLE) / count(mttr_minutes) AS avg_mttr"
    " FROM metric_history GROUP BY app_id"
)

RECENT_RTO_STATUS_SQL = (
    "SELECT app_id, metric_date, rto_compliant FROM metric_history"
    f" WHERE metric_date >= {_AS_OF} - INTERVAL 7 DAY"
)

UPTIME_HISTORY_SQL = "SELECT app_id, metric_date, uptime_percentage FROM metric_history"

LATEST_METRICS_SQL = (
    "SELECT * FROM metric_history ORDER BY metric_date DESC, app_id LIMIT 10"
)

RECENT_FAILURES_SQL = (
    "SELECT r.test_id, r.app_id, s.scenario_name, r.start_time, r.duration_ms,"
    " r.error_message FROM loaded_runs r LEFT JOIN scenarios s"
    " ON r.scenario_id = s.scenario_id WHERE r.status = 'failed'"
    " ORDER BY r.start_time DESC NULLS FIRST, r.test_id LIMIT 50"
)

TEAM_COMPLIANCE_SQL = (
    "SELECT owner_team, apps_count, mart_rows, compliant_rows,"
    f" {dsql.half_up('compliant_rows', 'mart_rows', 100, 5)} AS compliance_percentage"
    " FROM (SELECT a.owner_team, count(DISTINCT m.app_id) AS apps_count,"
    " count(*) AS mart_rows, count(*) FILTER (WHERE m.rto_compliant) AS compliant_rows"
    " FROM metric_history m JOIN apps a ON m.app_id = a.app_id GROUP BY a.owner_team)"
)

ROLLING_UPTIME_7D_SQL = (
    "SELECT app_id, metric_date, days_in_window, tests_7d, passed_7d,"
    f" {dsql.half_up('passed_7d', 'tests_7d', 100, 5)} AS uptime_7d FROM ("
    "SELECT m.app_id, m.metric_date, count(*) AS days_in_window,"
    " CAST(sum(w.total_tests) AS BIGINT) AS tests_7d,"
    " CAST(sum(w.passed_tests) AS BIGINT) AS passed_7d FROM metric_history m"
    " JOIN metric_history w ON w.app_id = m.app_id"
    " AND w.metric_date BETWEEN m.metric_date - INTERVAL 6 DAY AND m.metric_date"
    " GROUP BY m.app_id, m.metric_date)"
)

COMPLIANCE_STREAKS_SQL = (
    "WITH good AS (SELECT DISTINCT app_id, metric_date FROM metric_history"
    " WHERE rto_compliant), isl AS (SELECT app_id, metric_date, date_diff('day',"
    " DATE '1970-01-01', metric_date) - row_number() OVER (PARTITION BY app_id"
    " ORDER BY metric_date) AS g FROM good), s AS (SELECT app_id, count(*) AS len,"
    " min(metric_date) AS st, max(metric_date) AS en FROM isl GROUP BY app_id, g),"
    " best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id"
    " ORDER BY len DESC, st) AS r FROM s) WHERE r = 1)"
    " SELECT a.app_id, CAST(coalesce(b.len, 0) AS INTEGER) AS longest_streak,"
    " b.st AS streak_start, b.en AS streak_end"
    " FROM (SELECT DISTINCT app_id FROM metric_history) a LEFT JOIN best b"
    " ON a.app_id = b.app_id"
)

MONTHLY_UPTIME_ROLLUP_SQL = (
    "SELECT app_id, month, tests, passed,"
    f" {dsql.half_up('passed', 'tests', 100, 5)} AS uptime_percentage FROM ("
    "SELECT app_id, CAST(date_trunc('month', metric_date) AS DATE) AS month,"
    " CAST(sum(total_tests) AS BIGINT) AS tests, CAST(sum(passed_tests) AS BIGINT) AS passed"
    " FROM metric_history GROUP BY ROLLUP (CAST(date_trunc('month', metric_date) AS DATE), app_id))"
)

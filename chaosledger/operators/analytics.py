"""Analyses of clean runs beyond the daily mart.

Each function takes clean runs (times parsed, one row per test_id) and, where
named, a dimension. Groupings pre-aggregate on the map side, so a hot
application or a game day costs one partial row per task, not one task
holding all its rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaosledger.functions.json import duplicate_keys_last_wins, int_field, string_field
from chaosledger.functions.rounding import percent_half_up, ratio_half_up, round2_half_even
from chaosledger.functions import duckdb_sql as dsql
from chaosledger.operators.cleaning import CLEAN_RUNS_SQL, ENRICH_RUNS_SQL, enrich
from chaosledger.operators.metrics import COMPLIANT_UPTIME



def _failed():
    return F.col("status") == "failed"


def _passed():
    return F.col("status") == "passed"


def rto_breach_runs(runs: DataFrame, apps: DataFrame) -> DataFrame:
    """Failed runs of known applications that took longer than the RTO."""
    rto = apps.select("app_id", "app_name", "rto_requirement_minutes")
    limit_ms = F.col("rto_requirement_minutes").cast("bigint") * 60000
    return (runs.filter(_failed()).join(rto, "app_id", "inner")
            .filter(F.col("duration_ms") > limit_ms)
            .select("test_id", "app_id", "app_name", "scenario_id", "start_time",
                    "duration_ms", "rto_requirement_minutes",
                    (F.col("duration_ms") - limit_ms).alias("overrun_ms")))


def app_scorecard(runs: DataFrame, apps: DataFrame) -> DataFrame:
    """Per application over the whole period, with its attributes.

    Runs are first reduced to one row per (day, application), which also
    gives each day's compliance; the per-application totals then add up
    those rows.
    """
    e = enrich(runs)
    daily = e.groupBy(F.col("test_date"), "app_id").agg(
        F.count("status").alias("total"),
        F.count_if(_passed()).alias("passed"),
        F.count_if(_failed()).alias("failed"),
        F.sum(F.when(_failed(), F.col("duration_ms").cast("long"))).alias("failed_ms"),
        F.count_if(F.col("is_critical_failure")).alias("critical"),
    )
    day_uptime = round2_half_even(F.try_divide(F.col("passed").cast("double"), F.col("total"))
                                  * 100)
    per_app = daily.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("days_with_runs"),
        F.count_if(day_uptime >= COMPLIANT_UPTIME).alias("compliant_days"),
        F.sum("total").alias("total_tests"),
        F.sum("passed").alias("_passed"),
        F.sum("failed").alias("failed_tests"),
        F.sum("failed_ms").alias("_failed_ms"),
        F.sum("critical").alias("critical_failures"),
    )
    attrs = apps.select("app_id", "app_name", "rto_requirement_minutes", "is_critical")
    mttr = ratio_half_up(F.col("_failed_ms"), F.col("failed_tests") * 60000, precision=10)
    return per_app.join(attrs, "app_id", "left").select(
        "app_id", "app_name", "rto_requirement_minutes", "is_critical", "days_with_runs",
        "compliant_days", "total_tests", "failed_tests",
        percent_half_up("_passed", "total_tests").alias("uptime_percentage"),
        F.coalesce(mttr, F.lit(0).cast("decimal(10,2)")).alias("mttr_minutes"),
        "critical_failures",
    )


def scenario_app_matrix(runs: DataFrame) -> DataFrame:
    """Pass rates per (application, scenario), per application, per
    scenario and overall; NULL stands for all. The totals are added up from
    the counts of each pair, so that runs are grouped only once."""
    pairs = runs.groupBy("app_id", "scenario_id").agg(
        F.count(F.lit(1)).alias("_runs"),
        F.count_if(_failed()).alias("_failed"),
        F.count_if(_passed()).alias("_ok"),
    )
    agg = pairs.cube("app_id", "scenario_id").agg(
        F.sum("_runs").alias("runs"), F.sum("_failed").alias("failed_runs"),
        F.sum("_ok").alias("_passed"))
    return agg.select("app_id", "scenario_id", "runs", "failed_runs",
                      percent_half_up("_passed", "runs").alias("pass_rate"))


def hourly_failure_profile(runs: DataFrame) -> DataFrame:
    """Runs, failures and critical failures per scenario and hour of day."""
    return enrich(runs).groupBy("scenario_id", "test_hour").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(_failed()).alias("failed_runs"),
        F.count_if(F.col("is_critical_failure")).alias("critical_failures"),
    )


def failure_reason_counts(runs: DataFrame) -> DataFrame:
    """Failed runs per failure reason and retry count from their metadata.

    A value counts only with the right JSON type: the reason a string and
    the count an integer; a repeated key means its last value.
    """
    with duplicate_keys_last_wins(runs.sparkSession):
        meta = F.try_parse_json("metadata_json")
        fields = runs.filter(_failed()).select(
            string_field(meta, "failure_reason").alias("failure_reason"),
            int_field(meta, "retry_count").alias("retry_count"),
        )
    return fields.groupBy("failure_reason", "retry_count").agg(F.count(F.lit(1)).alias("runs"))


def critical_failures_daily(runs: DataFrame) -> DataFrame:
    """Per (start date, application) with failures: failed and critical
    counts and the longest failure in minutes."""
    return (enrich(runs).filter(_failed()).groupBy("test_date", "app_id").agg(
        F.count(F.lit(1)).alias("failed_runs"),
        F.count_if(F.col("is_critical_failure")).alias("critical_failures"),
        F.max("duration_minutes").alias("max_failed_minutes"),
    ))


def late_arrivals(runs: DataFrame) -> DataFrame:
    """Per start date, runs that arrived on a later date; those dates'
    mart rows need a refresh."""
    test_date = F.to_date("start_time")
    lag_days = F.datediff(F.to_date("received_at"), test_date)
    agg = runs.groupBy(test_date.alias("test_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(lag_days > 0).alias("late_runs"),
        F.max(lag_days).cast("int").alias("max_lag_days"),
    )
    return agg.select("*", (F.col("late_runs") > 0).alias("refresh_needed"))


def slowest_recoveries(runs: DataFrame, n: int = 10) -> DataFrame:
    """Per scenario, the n failed runs that took longest; a top-n report.

    Spark applies the rank limit within each partition before the shuffle,
    so at most n rows per scenario and task cross the network.
    """
    w = Window.partitionBy("scenario_id").orderBy(F.desc("duration_ms"), F.asc("test_id"))
    ranked = runs.filter(_failed()).select(
        "scenario_id", F.row_number().over(w).alias("position"),
        "test_id", "app_id", "duration_ms", "start_time")
    return ranked.filter(F.col("position") <= n)


# Relative accuracy of the approximate quantiles: the rank error is at most
# n / QUANTILE_ACCURACY, well inside one percent of the group size.
QUANTILE_ACCURACY = 10_000


def ingestion_lag_quantiles(runs: DataFrame) -> DataFrame:
    """Per start date: runs and the 50th, 95th and 99th percentile of the
    delay in seconds from a run's end to its arrival."""
    lag_s = F.timestamp_diff("MICROSECOND", F.col("end_time"), F.col("received_at")) / 1e6
    agg = runs.groupBy(F.to_date("start_time").alias("test_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx(lag_s, [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select("test_date", "runs",
                      *[F.col("_q")[i].cast("double").alias(name)
                        for i, name in enumerate(["p50_lag_s", "p95_lag_s", "p99_lag_s"])])


def duration_quantiles(runs: DataFrame) -> DataFrame:
    """Per scenario: failed runs and the 50th, 90th and 99th percentile of
    their duration in milliseconds."""
    agg = runs.filter(_failed()).groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("failed_runs"),
        F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select("scenario_id", "failed_runs",
                      *[F.col("_q")[i].cast("double").alias(name)
                        for i, name in enumerate(["p50_ms", "p90_ms", "p99_ms"])])


# Distinct ids up to 2 to this power are counted exactly by the sketch.
SKETCH_SIZE_LOG2 = 14


def approx_distinct_runs(events: DataFrame) -> DataFrame:
    """Per application: exact deliveries and an estimate of distinct test ids.

    One theta sketch per application, merged across tasks, so ids are never
    shuffled. It is exact until it is full and within about 1% beyond.
    """
    keyed = events.filter(F.col("app_id").isNotNull() & F.col("test_id").isNotNull())
    return keyed.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.theta_sketch_estimate(F.theta_sketch_agg("test_id", SKETCH_SIZE_LOG2))
        .cast("bigint").alias("distinct_runs_approx"))


def sample_draw(seed: int, key: str = "test_id"):
    """A uniform draw in [0, 1) that depends only on the seed and the key."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 40)) / float(1 << 40)


def run_sample_for_review(runs: DataFrame, seed: int = 7, fraction_failed: float = 0.1,
                          fraction_passed: float = 0.01) -> DataFrame:
    """A reproducible stratified sample of clean runs, heavier on failures;
    a sampling report. Each run is kept when its draw falls under its
    status's fraction, so reruns at any partitioning agree."""
    fraction = F.when(_failed(), F.lit(fraction_failed)).otherwise(F.lit(fraction_passed))
    return runs.filter(sample_draw(seed) < fraction)


def test_coverage_gaps(runs: DataFrame, apps: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per application and scenario: how often the fault was tested, when
    last, for how many dates since, and the longest time without a test.

    Dates count from the first to the last start date of any run. Both
    dimensions are small, and each of their pairs is a row of the result.
    """
    dates = runs.groupBy("app_id", "scenario_id", F.to_date("start_time").alias("_date")).agg(F.count(F.lit(1)).alias("_n"))
    span = runs.agg(F.min(F.to_date("start_time")).alias("_first"), F.max(F.to_date("start_time")).alias("_last"))
    before = F.lag("_date").over(Window.partitionBy("app_id", "scenario_id").orderBy("_date"))
    pairs = (dates.withColumn("_gap", F.datediff("_date", before) - 1).groupBy("app_id", "scenario_id")
             .agg(F.sum("_n").alias("runs"), F.min("_date").alias("_from"), F.max("_date").alias("last_tested"),
                  F.max("_gap").alias("_gap")))
    grid = apps.select("app_id", "app_name").crossJoin(scenarios.select("scenario_id", "scenario_name"))
    whole = F.coalesce(F.datediff("_last", "_first") + 1, F.lit(0))
    untested = F.coalesce(F.datediff("_last", "last_tested"), whole)
    return grid.join(pairs, ["app_id", "scenario_id"], "left").crossJoin(F.broadcast(span)).select(
        "app_id", "scenario_id", "app_name", "scenario_name", F.coalesce("runs", F.lit(0)).alias("runs"), "last_tested",
        untested.alias("untested_days"),
        F.greatest(untested, F.datediff("_from", "_first"), F.col("_gap")).alias("longest_gap_days"))


# Expected-result SQL (DuckDB) over views run_events, apps and scenarios.

_ENRICHED = f"({ENRICH_RUNS_SQL})"
_CLEAN = f"({CLEAN_RUNS_SQL})"

TEST_COVERAGE_GAPS_SQL = (
    f"WITH c AS (SELECT app_id, scenario_id, CAST(start_time AS DATE) AS d FROM {_CLEAN}),"
    " w AS (SELECT min(d) AS lo, max(d) AS hi FROM c),"
    " g AS (SELECT a.app_id, app_name, scenario_id, scenario_name FROM apps a CROSS JOIN scenarios),"
    # Days just outside the period stand for its ends.
    " m AS (SELECT DISTINCT app_id, scenario_id, d FROM c UNION"
    " SELECT app_id, scenario_id, unnest([lo - 1, hi + 1]) FROM g CROSS JOIN w),"
    " l AS (SELECT *, d - lag(d) OVER (PARTITION BY app_id, scenario_id ORDER BY d) - 1 AS gap FROM m),"
    " x AS (SELECT app_id, scenario_id, max(gap) AS gap FROM l GROUP BY ALL)"
    " SELECT g.*, count(c.d) AS runs, max(c.d) AS last_tested,"
    " any_value(hi) - coalesce(max(c.d), any_value(lo) - 1) AS untested_days, any_value(x.gap) AS longest_gap_days"
    " FROM g CROSS JOIN w JOIN x ON g.app_id = x.app_id AND g.scenario_id = x.scenario_id"
    " LEFT JOIN c ON g.app_id = c.app_id AND g.scenario_id = c.scenario_id GROUP BY ALL"
)

RTO_BREACH_RUNS_SQL = (
    "SELECT c.test_id, c.app_id, a.app_name, c.scenario_id, c.start_time, c.duration_ms,"
    " a.rto_requirement_minutes,"
    " CAST(c.duration_ms - a.rto_requirement_minutes::BIGINT * 60000 AS BIGINT) AS overrun_ms"
    f" FROM {_CLEAN} c JOIN apps a ON c.app_id = a.app_id WHERE c.status = 'failed'"
    " AND c.duration_ms > a.rto_requirement_minutes::BIGINT * 60000"
)

APP_SCORECARD_SQL = (
    "WITH d AS (SELECT test_date, app_id, count(status) AS total,"
    " count(*) FILTER (WHERE status = 'passed') AS passed,"
    " count(*) FILTER (WHERE status = 'failed') AS failed,"
    " sum(duration_ms) FILTER (WHERE status = 'failed') AS failed_ms,"
    " count(*) FILTER (WHERE is_critical_failure) AS critical"
    f" FROM {_ENRICHED} GROUP BY 1, 2), p AS (SELECT app_id, count(*) AS days_with_runs,"
    " count(*) FILTER (WHERE round_even(passed::DOUBLE / total * 100 * 100, 0) / 100"
    " >= 99.0) AS compliant_days, CAST(sum(total) AS BIGINT) AS total_tests,"
    " sum(passed) AS passed, CAST(sum(failed) AS BIGINT) AS failed_tests,"
    " sum(failed_ms) AS failed_ms, CAST(sum(critical) AS BIGINT) AS critical_failures"
    " FROM d GROUP BY app_id)"
    " SELECT p.app_id, a.app_name, a.rto_requirement_minutes, a.is_critical,"
    " days_with_runs, compliant_days, total_tests, failed_tests,"
    f" {dsql.half_up('passed', 'total_tests', 100, 5)} AS uptime_percentage,"
    f" coalesce({dsql.half_up('coalesce(failed_ms, 0)', 'failed_tests * 60000', 1, 10)},"
    " 0) AS mttr_minutes, critical_failures"
    " FROM p LEFT JOIN apps a ON p.app_id = a.app_id"
)

SCENARIO_APP_MATRIX_SQL = (
    "SELECT app_id, scenario_id, runs, failed_runs,"
    f" {dsql.half_up('passed', 'runs', 100, 5)} AS pass_rate FROM (SELECT app_id,"
    " scenario_id, count(*) AS runs, count(*) FILTER (WHERE status = 'failed')"
    " AS failed_runs, count(*) FILTER (WHERE status = 'passed') AS passed"
    f" FROM {_CLEAN} GROUP BY CUBE (app_id, scenario_id))"
)

HOURLY_FAILURE_PROFILE_SQL = (
    "SELECT scenario_id, test_hour, count(*) AS runs,"
    " count(*) FILTER (WHERE status = 'failed') AS failed_runs,"
    " count(*) FILTER (WHERE is_critical_failure) AS critical_failures"
    f" FROM {_ENRICHED} GROUP BY 1, 2"
)

CRITICAL_FAILURES_DAILY_SQL = (
    "SELECT test_date, app_id, count(*) AS failed_runs,"
    " count(*) FILTER (WHERE is_critical_failure) AS critical_failures,"
    f" max(duration_minutes) AS max_failed_minutes FROM {_ENRICHED}"
    " WHERE status = 'failed' GROUP BY 1, 2"
)

LATE_ARRIVALS_SQL = (
    "SELECT test_date, count(*) AS runs,"
    " count(*) FILTER (WHERE CAST(received_at AS DATE) > test_date) AS late_runs,"
    " CAST(max(date_diff('day', test_date, CAST(received_at AS DATE))) AS INTEGER)"
    " AS max_lag_days,"
    " count(*) FILTER (WHERE CAST(received_at AS DATE) > test_date) > 0 AS refresh_needed"
    f" FROM (SELECT *, CAST(start_time AS DATE) AS test_date FROM {_CLEAN}) GROUP BY 1"
)

SLOWEST_RECOVERIES_SQL = (
    "SELECT scenario_id, CAST(position AS INTEGER) AS position, test_id, app_id,"
    " duration_ms, start_time FROM (SELECT *, row_number() OVER (PARTITION BY scenario_id"
    f" ORDER BY duration_ms DESC, test_id) AS position FROM {_CLEAN}"
    " WHERE status = 'failed') WHERE position <= 10"
)


def rto_breach_summary(runs: DataFrame, apps: DataFrame) -> DataFrame:
    """Per known application: failed runs, how many broke the RTO, the
    breach rate among failures and the worst overrun in minutes."""
    rto = apps.select("app_id", "app_name", "rto_requirement_minutes")
    limit_ms = F.col("rto_requirement_minutes").cast("bigint") * 60000
    failed = runs.filter(_failed()).join(rto, "app_id", "inner")
    agg = failed.groupBy("app_id", "app_name", "rto_requirement_minutes").agg(
        F.count(F.lit(1)).alias("failed_runs"),
        F.count_if(F.col("duration_ms") > limit_ms).alias("breaches"),
        F.max(F.col("duration_ms") - limit_ms).alias("_worst_ms"),
    )
    return agg.select(
        "app_id", "app_name", "rto_requirement_minutes", "failed_runs", "breaches",
        percent_half_up("breaches", "failed_runs").alias("breach_rate"),
        F.when(F.col("breaches") > 0,
               ratio_half_up(F.col("_worst_ms"), F.lit(60000), precision=10))
        .alias("worst_overrun_minutes"),
    )


RTO_BREACH_SUMMARY_SQL = (
    "SELECT app_id, app_name, rto_requirement_minutes, failed_runs, breaches,"
    f" {dsql.half_up('breaches', 'failed_runs', 100, 5)} AS breach_rate,"
    f" CASE WHEN breaches > 0 THEN {dsql.half_up('worst_ms', '60000', 1, 10)} END"
    " AS worst_overrun_minutes FROM (SELECT c.app_id, a.app_name,"
    " a.rto_requirement_minutes, count(*) AS failed_runs,"
    " count(*) FILTER (WHERE c.duration_ms > a.rto_requirement_minutes::BIGINT * 60000)"
    " AS breaches, max(c.duration_ms - a.rto_requirement_minutes::BIGINT * 60000) AS worst_ms"
    f" FROM {_CLEAN} c JOIN apps a ON c.app_id = a.app_id WHERE c.status = 'failed'"
    " GROUP BY 1, 2, 3)"
)

"""Synthetic failure-injection runs, generated on the cluster.

Every random draw is a hash of (seed, date, row, field), so the same
parameters give the same rows at any partitioning and any cluster size.
Applications and scenarios are drawn uniformly from the given dimensions by
joining on a draw-derived index, so the ids never pass through the driver.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chaosledger.schemas import (GENERATOR_FAILED_SHARE,
                                 GENERATOR_FAILURE_MS, GENERATOR_OTHER_FAILURE_MS,
                                 GENERATOR_PASSED_MS, RAW_COLUMNS)


def draw(seed: int, field: str) -> Column:
    """Uniform in [0, 1) from the first eight hex digits of
    md5(seed:date:row:field)."""
    text = F.concat_ws(":", F.lit(str(seed)), F.col("_date").cast("string"),
                       F.col("_row").cast("string"), F.lit(field))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / float(1 << 32)


def uniform_int(seed: int, field: str, lo: int, hi: int) -> Column:
    """Uniform integer in lo..hi inclusive."""
    return (F.lit(lo) + F.floor(draw(seed, field) * (hi - lo + 1))).cast("int")


def _uuid(seed: int) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("_date").cast("string"),
                          F.col("_row").cast("string"), F.lit("test_id")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(F.lit("a"), F.substring(h, 18, 3)), F.substring(h, 21, 12))


def _indexed(dim: DataFrame, key: str, idx: str, *others: str) -> DataFrame:
    """The dimension's ids numbered 0..n-1 in id order. Dimensions are small
    and fixed in size, so one window over them is cheap."""
    return dim.dropDuplicates([key]).select(
        key, *others, (F.row_number().over(Window.orderBy(key)) - 1).alias(idx))


def _failure_ms(seed: int) -> Column:
    u = draw(seed, "failed_ms")
    out = None
    for sid, (lo, hi) in GENERATOR_FAILURE_MS.items():
        value = (F.lit(lo) + F.floor(u * (hi - lo + 1))).cast("int")
        out = (F.when(F.col("scenario_id") == sid, value) if out is None
               else out.when(F.col("scenario_id") == sid, value))
    lo, hi = GENERATOR_OTHER_FAILURE_MS
    return out.otherwise((F.lit(lo) + F.floor(u * (hi - lo + 1))).cast("int"))


def generate_runs(spark: SparkSession, apps: DataFrame, scenarios: DataFrame, as_of: dt.date,
                  num_days: int = 7, per_day: int = 50, seed: int = 0) -> DataFrame:
    """per_day runs for each date from as_of - num_days + 1 to as_of.

    Status is 'failed' with probability 0.15; passed runs last 100-5,000 ms
    and failed ones a scenario-specific range; the start is a uniform second
    of the date and the end adds the duration. Failed runs get a message that
    names their scenario and metadata with a retry count of 1-3.
    """
    n = num_days * per_day
    app_idx = _indexed(apps, "app_id", "_app_idx")
    scen_idx = _indexed(scenarios, "scenario_id", "_scen_idx", "scenario_name", "component_tested")
    n_apps = app_idx.agg(F.count(F.lit(1))).first()[0]
    n_scen = scen_idx.agg(F.count(F.lit(1))).first()[0]
    first_day = F.date_sub(F.lit(as_of), num_days - 1)
    base = spark.range(n).select(
        F.date_add(first_day, (F.col("id") / per_day).cast("int")).alias("_date"),
        (F.col("id") % per_day).alias("_row"))
    base = base.select(
        "*",
        F.floor(draw(seed, "app_id") * n_apps).cast("int").alias("_app_idx"),
        F.floor(draw(seed, "scenario_id") * n_scen).cast("int").alias("_scen_idx"),
    )
    runs = base.join(app_idx, "_app_idx").join(scen_idx, "_scen_idx")
    failed = draw(seed, "status") < GENERATOR_FAILED_SHARE
    lo, hi = GENERATOR_PASSED_MS
    runs = runs.select(
        "*", F.when(failed, "failed").otherwise("passed").alias("status"))
    duration = F.when(F.col("status") == "failed", _failure_ms(seed)).otherwise(
        uniform_int(seed, "passed_ms", lo, hi))
    start = F.col("_date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), uniform_int(seed, "second", 0, 86399))
    message = F.concat_ws(" ", "component_tested", F.lit("did not recover from"), "scenario_name")
    runs = runs.select(
        _uuid(seed).alias("test_id"), "app_id", "scenario_id", "status",
        duration.alias("duration_ms"), start.alias("start_time"), message.alias("_message"),
        uniform_int(seed, "retry_count", 1, 3).alias("_retry"))
    is_failed = F.col("status") == "failed"
    return runs.select(
        "test_id", F.col("app_id").cast("int"), F.col("scenario_id").cast("int"),
        "start_time",
        F.timestamp_add("MILLISECOND", F.col("duration_ms"), F.col("start_time")).alias("end_time"),
        "duration_ms", "status",
        F.when(is_failed, F.col("_message")).alias("error_message"),
        F.when(is_failed, F.to_json(F.struct(F.col("_message").alias("failure_reason"),
                                             F.col("_retry").alias("retry_count"))))
        .alias("metadata_json"),
    ).select(*RAW_COLUMNS)

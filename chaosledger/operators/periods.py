"""Periods in which an application failed at a steady rate."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaosledger.functions.rounding import percent_half_up


def best_cuts(tests: np.ndarray, failed: np.ndarray) -> list[int]:
    """Where periods begin if their summed cost is the smallest possible.

    A period costs the surprise of its results at its own failure rate, plus
    the logarithm of all tests, the price of another cut. The cheapest way to
    cut the first days is built up day by day.
    """
    n, f = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (tests, failed))
    surprise = lambda part, whole: -part * np.log(np.where(part > 0, part, whole) / whole)
    cost, start = np.zeros(len(n)), np.zeros(len(n), int)
    for day in range(1, len(n)):
        size, bad = n[day] - n[:day], f[day] - f[:day]
        ways = cost[:day] + np.log(n[-1]) + surprise(bad, size) + surprise(size - bad, size)
        start[day] = ways.argmin()
        cost[day] = ways[start[day]]
    cuts, day = [], len(n) - 1
    while day > 0:
        day = int(start[day])
        cuts.append(day)
    return cuts[::-1]


def failure_rate_periods(mart: DataFrame) -> DataFrame:
    """Per application and period of steady failure rate: its first and last
    date, tests, failures and failure percentage.

    Days without tests, or with impossible counts, are left out. A task holds
    one row for each date of an application, whatever the number of runs.
    """
    days = (mart.filter("total_tests > 0 AND failed_tests BETWEEN 0 AND total_tests")
            .groupBy("app_id", "metric_date").agg(F.sum("total_tests").alias("tests"), F.sum("failed_tests").alias("failed")))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("metric_date")
        begins = np.zeros(len(rows), int)
        begins[best_cuts(rows["tests"].to_numpy(), rows["failed"].to_numpy())] = 1
        return rows.assign(period=np.cumsum(begins))

    schema = "app_id int, metric_date date, tests bigint, failed bigint, period bigint"
    return (days.groupBy("app_id").applyInPandas(cut, schema).groupBy("app_id", "period").agg(
        F.min("metric_date").alias("period_start"), F.max("metric_date").alias("period_end"),
        F.sum("tests").alias("total_tests"), F.sum("failed").alias("failed_tests"))
        .select("app_id", "period_start", "period_end", "total_tests", "failed_tests",
                percent_half_up("failed_tests", "total_tests").alias("failure_percentage")))

"""Outages of several applications, periods of steady failure rate, gaps in
test coverage and plain record files. Runs are made up for the tests."""

import datetime as dt
import itertools
import json
import math

import numpy as np
import pytest

from chaosledger import entrypoints as ep
from chaosledger.operators import analytics, outages, periods
from chaosledger.schemas import MART
from tests.compare import assert_same, duckdb_over

CASES = [(ep.peak_outages, outages.PEAK_OUTAGES_SQL), (ep.joint_outages, outages.JOINT_OUTAGES_SQL),
         (ep.test_coverage_gaps, analytics.TEST_COVERAGE_GAPS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_matches_expected_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = job(spark, folder)
    assert got.count() > 0
    assert_same(got, duckdb_over(folder), sql)


def cost(tests, failed, cuts):
    total, whole = 0.0, sum(tests)
    for i, j in itertools.pairwise([*cuts, len(tests)]):
        n, f = sum(tests[i:j]), sum(failed[i:j])
        total += math.log(whole) - sum(k * math.log(k / n) for k in (f, n - f) if k)
    return total


def test_periods_cost_the_least():
    draw = np.random.default_rng(6)
    for _ in range(60):
        tests = draw.integers(1, 60, draw.integers(1, 9))
        failed = draw.binomial(tests, draw.choice([0.0, 0.1, 0.9], len(tests)))
        found = periods.best_cuts(tests, failed)
        ways = [(0, *c) for n in range(len(tests)) for c in itertools.combinations(range(1, len(tests)), n)]
        assert found[0] == 0
        assert cost(tests, failed, found) == pytest.approx(min(cost(tests, failed, w) for w in ways))


def test_periods_of_one_application(spark):
    day = lambda n: dt.date(2026, 5, 1) + dt.timedelta(n)
    mart = [(n, 1, day(2 * n), 50, 0, 0 if n < 10 else 25, None, None, None, None, None) for n in range(20)]
    mart += [(90, 1, day(0), 50, 0, 0, None, None, None, None, None), (91, 1, day(1), 0, 0, 0, None, None, None, None, None),
             (92, 2, day(1), 5, 0, None, None, None, None, None, None), (93, 2, day(1), 5, 0, 6, None, None, None, None, None)]
    got = periods.failure_rate_periods(spark.createDataFrame(mart, MART)).collect()
    assert sorted((r.period_start, r.period_end, r.total_tests, r.failed_tests, float(r.failure_percentage)) for r in got) == [
        (day(0), day(18), 550, 0, 0.0), (day(20), day(38), 500, 250, 50.0)]

"""The list of incidents. Runs are made up for the tests."""

import datetime as dt
import itertools
import random

import pytest

from chaosledger import entrypoints as ep
from chaosledger.operators.incidents import LIVE_INCIDENTS_SQL
from chaosledger.schemas import INCIDENTS
from chaosledger.streaming.runs import read_run_stream
from tests.compare import assert_same, duckdb_over


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_matches_expected_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    got = ep.live_incidents(spark, folder)
    assert got.count() > 0
    assert got.schema == INCIDENTS
    assert_same(got, duckdb_over(folder), LIVE_INCIDENTS_SQL)


def listed(found):
    return sorted((r.first_test_id, r.app_id, r.opened_at, r.failed_runs, r.closed_at) for r in found.read().collect())


def at(day, hour, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)

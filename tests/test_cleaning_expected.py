"""Cleaning and metrics operators against their expected-result SQL."""

import pytest

from chaosledger import entrypoints as ep
from chaosledger.operators import cleaning, metrics
from tests.compare import assert_same, duckdb_over

CASES = [
    ("validate_records", ep.validate_records, cleaning.VALIDATE_RECORDS_SQL),
    ("filter_valid", ep.filter_valid, cleaning.FILTER_VALID_SQL),
    ("parse_timestamps", ep.parse_timestamps, cleaning.PARSE_TIMESTAMPS_SQL),
    ("dedup_keep_first", ep.dedup_keep_first, cleaning.DEDUP_KEEP_FIRST_SQL),
    ("clean_runs", ep.clean_runs, cleaning.CLEAN_RUNS_SQL),
    ("enrich_runs", ep.enrich_runs, cleaning.ENRICH_RUNS_SQL),
    ("format_timestamps", ep.format_timestamps, cleaning.FORMAT_TIMESTAMPS_SQL),
    ("project_raw", ep.project_raw, cleaning.PROJECT_RAW_SQL),
    ("transform_batch", ep.transform_batch, cleaning.TRANSFORM_BATCH_SQL),
    ("cleaning_counts", ep.cleaning_counts, cleaning.CLEANING_COUNTS_SQL),
    ("daily_metrics", ep.daily_metrics, metrics.DAILY_METRICS_SQL),
    ("project_metrics", ep.project_metrics, metrics.PROJECT_METRICS_SQL),
    ("metrics_summary", ep.metrics_summary, metrics.METRICS_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_matches_expected_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duckdb_over(folder), sql)

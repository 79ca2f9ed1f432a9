"""Layer jobs, streams and dimension updates against their expected-result SQL."""

import pytest

from chaosledger import entrypoints as ep
from chaosledger.operators import dimensions
from chaosledger.plans import catalog, loading
from chaosledger.streaming import runs
from tests.compare import assert_same, duckdb_over

CASES = [
    ("stage_enrich", ep.stage_enrich, loading.STAGE_ENRICH_SQL),
    ("slice_by_ingest_date", ep.slice_by_ingest_date, loading.SLICE_BY_INGEST_DATE_SQL),
    ("slice_by_event_date", ep.slice_by_event_date, loading.SLICE_BY_EVENT_DATE_SQL),
    ("layer_counts", ep.layer_counts, loading.LAYER_COUNTS_SQL),
    ("truncate_layers", ep.truncate_layers, loading.TRUNCATE_LAYERS_SQL),
    ("mart_reconciliation", ep.mart_reconciliation, loading.MART_RECONCILIATION_SQL),
    ("assign_surrogate_keys", ep.assign_surrogate_keys, loading.ASSIGN_SURROGATE_KEYS_SQL),
    ("load_raw", ep.load_raw, loading.LOAD_RAW_SQL),
    ("load_raw_resume", ep.load_raw_resume, loading.LOAD_RAW_RESUME_SQL),
    ("populate_staging", ep.populate_staging, loading.POPULATE_STAGING_SQL),
    ("refresh_metrics", ep.refresh_metrics, loading.REFRESH_METRICS_SQL),
    ("daily_run", ep.daily_run, loading.DAILY_RUN_SQL),
    ("backfill_layers", ep.backfill_layers, loading.BACKFILL_LAYERS_SQL),
    ("stream_dedup_raw", ep.stream_dedup_raw, loading.STREAM_DEDUP_RAW_SQL),
    ("stream_runs_to_mart", ep.stream_runs_to_mart, loading.STREAM_RUNS_TO_MART_SQL),
    ("stream_quality_counts", ep.stream_quality_counts, runs.STREAM_QUALITY_COUNTS_SQL),
    ("seed_dimensions", ep.seed_dimensions, dimensions.SEED_DIMENSIONS_SQL),
    ("upsert_records", ep.upsert_records, dimensions.UPSERT_RECORDS_SQL),
    ("upsert_columns", ep.upsert_columns, dimensions.UPSERT_COLUMNS_SQL),
    ("stale_staged_names", ep.stale_staged_names, dimensions.STALE_STAGED_NAMES_SQL),
    ("create_tables", ep.create_tables, catalog.CREATE_TABLES_SQL),
    ("sql_insert_select", ep.sql_insert_select, loading.POPULATE_STAGING_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_matches_expected_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duckdb_over(folder), sql)

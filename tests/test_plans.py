"""Plan checks: dimensions are broadcast, scans read only needed columns,
layer reads prune date folders, and no job runs Python per row."""

import contextlib
import datetime as dt
import io

import pytest

from chaosledger import entrypoints as ep
from chaosledger.plans import loading
from chaosledger.plans.store import LayerStore, work_folder
from chaosledger.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [ep.report_daily_uptime, ep.report_rto_compliance,
                                 ep.rto_breach_runs, ep.app_scorecard, ep.check_foreign_keys,
                                 ep.stage_enrich])
def test_dimension_joins_are_broadcast(spark, small_folder, job):
    text = plan_text(job(spark, small_folder))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_scans_read_only_needed_columns(spark, small_folder):
    text = plan_text(ep.daily_metrics(spark, small_folder))
    scans = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert scans and all("error_message" not in s and "metadata_json" not in s for s in scans)
    assert "PushedFilters: [IsNotNull(test_id)" in text


def test_layer_day_reads_prune_partitions(spark, small_folder):
    store = LayerStore(spark, work_folder(spark, "test-plans"))
    raw, apps, scenarios, mart = (read_table(spark, small_folder, t) for t in (
        "loaded_runs", "apps", "scenarios", "metric_history"))
    loading.initialize(store, raw, apps, scenarios, mart)
    day = dt.date(2026, 8, 20)
    raw_day = store.read_days("raw", [day]).filter(loading._on_day("created_at", day))
    assert "PartitionFilters: [isnotnull(ingest_date" in plan_text(raw_day)
    assert "(ingest_date" in plan_text(raw_day)
    assert "(event_date" in plan_text(store.read_days("staging", [day]))
    assert "(metric_day" in plan_text(store.read_days("mart", [day]))


@pytest.mark.parametrize("job", [ep.clean_runs, ep.daily_metrics, ep.check_types,
                                 ep.ingest_run_payloads, ep.failure_reason_counts,
                                 ep.ingestion_lag_quantiles, ep.approx_distinct_runs,
                                 ep.failure_risk_model, ep.generate_runs])
def test_no_python_runs_per_row(spark, small_folder, job):
    text = plan_text(job(spark, small_folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas", "PythonUDF"):
        assert node not in text


def test_keep_first_limits_before_the_exchange(spark, small_folder):
    text = plan_text(ep.clean_runs(spark, small_folder))
    assert "WindowGroupLimit" in text and "Partial" in text

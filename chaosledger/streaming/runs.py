"""Streaming loads of incoming runs.

Runs are read as a file stream in arrival order. Progress is saved in a
checkpoint folder, so a restarted stream resumes after the last finished
micro-batch, and every write a micro-batch makes is keyed (skip test ids
already loaded, upsert mart rows), so a micro-batch replayed after a stop
writes nothing twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaosledger.plans import loading
from chaosledger.plans.store import LayerStore
from chaosledger.schemas import RUN_EVENTS, STATUSES


def read_run_stream(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """Incoming runs at `path` (a folder of Parquet files, or a glob) as a
    stream with the declared schema. A path naming a single file is turned
    into a glob matching just that file, since a file stream lists a
    folder or a pattern."""
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        path = path[:-1] + "[t]"
    return (spark.readStream.schema(RUN_EVENTS).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Run a stream over all that its source holds beyond the saved progress."""
    q = (stream_writer.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def load_stream_batch(store: LayerStore, batch: DataFrame, apps: DataFrame,
                      scenarios: DataFrame) -> loading.RawLoad:
    """Load one micro-batch into raw: valid rows with a UUID and known ids,
    per canonical test id the earliest row, ids raw has skipped."""
    return loading.load_raw_resume(store, batch, apps, scenarios, clean_first=False)


def stream_dedup_raw(store: LayerStore, source: DataFrame, apps: DataFrame,
                     scenarios: DataFrame, checkpoint: str) -> None:
    """Append streamed runs to raw exactly once per test id."""
    def each(batch, batch_id):
        load_stream_batch(store, batch, apps, scenarios)
    run_to_end(source.writeStream.foreachBatch(each), checkpoint)


def load_to_mart(store: LayerStore, batch: DataFrame, apps: DataFrame, scenarios: DataFrame,
                 loaded_at) -> None:
    """Load a micro-batch into raw, stage its runs with current names and
    recompute their start dates. After a stop at any write, a replay of the
    micro-batch finishes all of its runs."""
    load = load_stream_batch(store, batch, apps, scenarios)
    rows = loading.loaded_rows(store, load)
    loading.stage_new_runs(store, rows, apps, scenarios, loaded_at)
    loading.refresh_metrics(store, rows.select(F.to_date("start_time").alias("d")), loaded_at)


def stream_runs_to_mart(store: LayerStore, source: DataFrame, apps: DataFrame,
                        scenarios: DataFrame, checkpoint: str, loaded_at) -> None:
    """Keep raw, staging and mart current from a stream of runs; late rows
    fold into their own event date."""
    def each(batch, batch_id):
        load_to_mart(store, batch, apps, scenarios, loaded_at)
    run_to_end(source.writeStream.foreachBatch(each), checkpoint)


COUNT_COLUMNS = ("total_records", "null_app_ids", "null_status", "invalid_status_values",
                 "invalid_duration")


def quality_counts_by_day(events: DataFrame) -> DataFrame:
    """The quality counts per arrival date, as a (streaming) aggregation."""
    return events.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("app_id").isNull()).alias("null_app_ids"),
        F.count_if(F.col("status").isNull()).alias("null_status"),
        F.count_if(F.col("status").isNull() | ~F.col("status").isin(*STATUSES))
        .alias("invalid_status_values"),
        F.count_if(F.col("duration_ms") <= 0).alias("invalid_duration"),
    )


def stream_quality_counts(source: DataFrame, target: str, checkpoint: str) -> None:
    """Keep per-day quality counts current at `target` while runs stream in.

    The running totals live in the stream's state, one row per arrival
    date, without a watermark so no late row is dropped. Each micro-batch
    emits the dates it changed with their full totals, and those date
    partitions are rewritten, which is idempotent on replay.
    """
    def each(updated, batch_id):
        (updated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("received_date").parquet(target))
    run_to_end(quality_counts_by_day(source).writeStream.outputMode("update").foreachBatch(each),
               checkpoint)


# Expected-result SQL (DuckDB) for the per-day quality counts over run_events.
STREAM_QUALITY_COUNTS_SQL = (
    "SELECT CAST(received_at AS DATE) AS received_date, count(*) AS total_records,"
    " count(*) FILTER (WHERE app_id IS NULL) AS null_app_ids,"
    " count(*) FILTER (WHERE status IS NULL) AS null_status,"
    " count(*) FILTER (WHERE status IS NULL OR status NOT IN ('passed', 'failed'))"
    " AS invalid_status_values,"
    " count(*) FILTER (WHERE duration_ms <= 0) AS invalid_duration"
    " FROM run_events GROUP BY 1"
)

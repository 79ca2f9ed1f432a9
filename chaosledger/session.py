"""Spark settings for running the ledger's jobs at scale."""

from pyspark.sql import SparkSession

# Target bytes per shuffle partition after adaptive coalescing, and the
# input split size; both keep a task's working set well inside executor
# memory.
ADVISORY_PARTITION_BYTES = 128 * 1024 * 1024
MAX_SPLIT_BYTES = 256 * 1024 * 1024


def recommended_conf(input_bytes: int | None = None, cores: int | None = None) -> dict:
    """Settings for the ledger's jobs.

    Adaptive execution re-plans joins and merges or splits shuffle
    partitions from real sizes; skew handling splits a hot application's
    partitions; wall-clock times are kept in UTC. The shuffle partition
    count starts from the input size so that partitions hold about the
    advisory size before coalescing.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(MAX_SPLIT_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if input_bytes:
        partitions = max(cores or 1, -(-input_bytes // ADVISORY_PARTITION_BYTES))
        conf["spark.sql.shuffle.partitions"] = str(partitions)
    return conf


def build_session(app_name: str = "chaosledger", input_bytes: int | None = None,
                  cores: int | None = None) -> SparkSession:
    """A session with the recommended settings; cluster and checkpoint
    folder come from the submitting environment."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in recommended_conf(input_bytes, cores).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

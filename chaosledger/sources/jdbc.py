"""Exporting the mart to a relational database over JDBC.

The table is created if absent with the mart's exact column types, written
in parallel batches, and read back split into ranges of metric_id so every
executor reads its own slice. The database must be reachable from every
executor.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaosledger.schemas import MART

# Column types for the created table, so decimals keep their scale and
# timestamps their microseconds.
MART_COLUMN_TYPES = (
    "metric_id INTEGER, app_id INTEGER, metric_date DATE, total_tests INTEGER,"
    " passed_tests INTEGER, failed_tests INTEGER, uptime_percentage DECIMAL(5,2),"
    " avg_duration_ms INTEGER, mttr_minutes DECIMAL(10,2), rto_compliant BOOLEAN,"
    " created_at TIMESTAMP"
)


def write_mart(mart: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 10_000) -> None:
    """Append the mart's rows to `table`, creating it if absent."""
    (mart.select(*MART.fieldNames()).write.format("jdbc")
     .option("url", url).option("dbtable", table)
     .option("createTableColumnTypes", MART_COLUMN_TYPES)
     .option("batchsize", batch_size)
     .options(**(properties or {})).mode("append").save())


def read_mart(spark: SparkSession, url: str, table: str, bounds: tuple,
              partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read `table` back in `partitions` ranges of metric_id between the
    given bounds (inclusive), as timestamp_ntz and with the mart's schema."""
    lo, hi = bounds
    df = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
          .option("partitionColumn", "metric_id").option("lowerBound", lo)
          .option("upperBound", hi + 1).option("numPartitions", partitions)
          .option("preferTimestampNTZ", "true")
          .options(**(properties or {})).load())
    return df.select(*[F.col(f.name).cast(f.dataType) for f in MART.fields])


def export_mart_jdbc(spark: SparkSession, mart: DataFrame, url: str, table: str,
                     partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Write the mart over JDBC and read it back in parallel."""
    write_mart(mart, url, table, properties)
    bounds = mart.agg(F.min("metric_id"), F.max("metric_id")).first()
    return read_mart(spark, url, table, (bounds[0] or 0, bounds[1] or 0), partitions,
                     properties)

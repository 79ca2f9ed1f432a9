"""Incoming run records as a typed table.

Records are read against the declared record schema, never an inferred one:
a missing key becomes NULL, an extra key is ignored, and a value of the
wrong JSON type becomes NULL, which validation then rejects.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chaosledger.schemas import RAW_COLUMNS, RUN_EVENTS

RECORD_FIELDS = RUN_EVENTS.fieldNames()
FILE_RECORDS = T.StructType([RUN_EVENTS[c] for c in RAW_COLUMNS] + [T.StructField("file_date", T.DateType())])


def read_run_records(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines files of run records at `path`, with the declared schema;
    `received_at` defaults to the read time when a record has none."""
    df = spark.read.schema(RUN_EVENTS).option("mode", "PERMISSIVE").json(path)
    return df.withColumn("received_at", F.coalesce("received_at", F.localtimestamp()))


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """Plain run records from JSON-lines files, with file_date and `position`,
    a record's place among all of its date, from 1.

    The files of a date lie in `path`/file_date=<date>, and follow each other
    by name. Spark reads large files in blocks and each block in order, so
    records are numbered within their block and continue from the records of
    the blocks before. No date is ever in one task, and splitting a date over
    more files changes nothing.
    """
    block = ["file_date", "_file", "_block"]
    rows = (spark.read.schema(FILE_RECORDS).json(path)
            .select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_block"))
            .withColumn("_line", F.monotonically_increasing_id()))
    before = Window.partitionBy("file_date").orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*block).agg(F.count(F.lit(1)).alias("_n")).select(
        *block, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*block).orderBy("_line"))
    return (rows.withColumn("_place", place).join(blocks, block)
            .withColumn("position", F.col("_before") + F.col("_place")).select(*FILE_RECORDS.fieldNames(), "position"))


def records_frame(spark: SparkSession, records: list) -> DataFrame:
    """A small batch of records (dicts) as a typed table, in arrival order:
    ingest_seq numbers them when they carry none. Meant for batches that
    already sit in the driver, such as one request's worth."""
    rows = []
    for i, record in enumerate(records):
        row = [record.get(name) for name in RECORD_FIELDS]
        seq = RECORD_FIELDS.index("ingest_seq")
        if row[seq] is None:
            row[seq] = i + 1
        rows.append(tuple(row))
    return spark.createDataFrame(rows, RUN_EVENTS)

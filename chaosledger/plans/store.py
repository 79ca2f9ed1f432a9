"""The ledger's layers as Parquet tables under one root folder.

raw is partitioned by ingestion date, staging by event date and the mart by
metric date, so the daily jobs read and rewrite only the days they touch.
Parquet has no transactions: appends are made idempotent by the loaders
(they skip keys already present) and a touched mart date is computed anew from
staging and replaced, so a rerun after a stop completes the work.
"""

import datetime as dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chaosledger import schemas

LAYOUT = {
    # name: (schema, partition column, column whose date it is)
    "raw": (schemas.RAW, "ingest_date", "created_at"),
    "staging": (schemas.STAGING, "event_date", "start_time"),
    "mart": (schemas.MART, "metric_day", "metric_date"),
    "quarantine": (T.StructType(schemas.QUARANTINE.fields + [
        T.StructField("run_date", T.DateType())]), "run_date", None),
    "apps": (schemas.APPS, None, None),
    "scenarios": (schemas.SCENARIOS, None, None),
    "journal": (T.StructType([
        T.StructField("run_date", T.DateType()),
        T.StructField("step", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("finished_at", T.TimestampNTZType()),
    ]), None, None),
    "loads": (schemas.LOADS, None, None),
}


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder. A local session without one gets a
    new temporary folder; a cluster must name a folder every executor can
    reach."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="chaosledger-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def checkpointed(df: DataFrame) -> DataFrame:
    """df computed once and kept in the session's checkpoint folder."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one job's tables inside the session's checkpoint
    folder."""
    return f"{checkpoint_folder(spark).rstrip('/')}/chaosledger/{name}-{uuid.uuid4().hex[:12]}"


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table. Spark sees that it is empty while planning."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def keep_outputs(spark: SparkSession, job: str, folder: str | None, outputs: dict[str, DataFrame]) -> None:
    """Write a job's side outputs, such as its quarantine and counts.

    Each is a table below `folder` (default: a new work folder), to which every
    call adds its rows under a `run` of its own.
    """
    root, run = folder or work_folder(spark, job), f"{job}-{uuid.uuid4().hex[:12]}"
    for name, df in outputs.items():
        df.write.parquet(f"{root.rstrip('/')}/{name}/run={run}")


EMPTIED = "emptied "


class LayerStore:
    """raw, staging, mart, quarantine and a step journal under `root`.

    `given` maps layers to history that lies elsewhere. It is read in place
    and never copied or changed: a layer is its given rows and those written
    under `root`, and a mart date written under `root` replaces the given
    one. Open the same root with the same history to continue a ledger.
    """

    def __init__(self, spark: SparkSession, root: str, given: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.given = dict(given or {})
        if self.given:
            emptied = self.read("journal").filter(F.col("step").startswith(EMPTIED))
            for row in emptied.select("step").distinct().collect():
                self.given.pop(row[0][len(EMPTIED):], None)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _stored_schema(self, name: str) -> T.StructType:
        schema, part = LAYOUT[name][:2]
        if part and part not in schema.fieldNames():
            return T.StructType(schema.fields + [T.StructField(part, T.DateType())])
        return schema

    def _stored(self, name: str) -> DataFrame:
        written = self._written(name)
        if name not in self.given:
            return written
        given = self._with_partition(name, self.given[name])
        if name == "mart":
            part = LAYOUT[name][1]
            given = given.join(written.select(part).distinct(), part, "left_anti")
        return given.unionByName(written)

    def _written(self, name: str) -> DataFrame:
        schema = self._stored_schema(name)
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
            return no_rows(self.spark, schema)

    def read(self, name: str) -> DataFrame:
        """The table's rows with its declared columns; a table never written
        reads as empty."""
        return self._stored(name).select(*LAYOUT[name][0].fieldNames())

    def read_days(self, name: str, days: list, added: bool = False) -> DataFrame:
        """Every row of the partitions of `days`; the filter on the partition
        column prunes folders before any file is listed or read. The span of
        the days is also a filter that Parquet applies to given history.
        With `added`, only rows written under root, without given history."""
        schema, part, source = LAYOUT[name]
        days = sorted(set(days))
        rows = (self._written(name) if added else self._stored(name)).filter(F.col(part).isin(days))
        if days and source:
            rows = rows.filter((F.col(source) >= F.lit(days[0]))
                               & (F.col(source) < F.lit(days[-1] + dt.timedelta(days=1))))
        return rows.select(*schema.fieldNames())

    def stash(self, df: DataFrame, label: str) -> DataFrame:
        """df written once to this store's work folder and read back.

        Cuts the lineage, so later uses read the same rows without
        recomputing them, and the copy survives the loss of executors. Zstandard
        halves the room that run ids take.
        """
        path = f"{self.root}/_work/{label}-{uuid.uuid4().hex[:12]}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _with_partition(self, name: str, df: DataFrame) -> DataFrame:
        schema, part, source = LAYOUT[name]
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if part and source is not None:
            df = df.withColumn(part, F.to_date(source))
        return df

    def _writer(self, name: str, df: DataFrame, tasks: int | None = None):
        """A writer that lays rows out by the table's partition column.

        The rebalance hint lets adaptive execution give one task several small
        dates and split a hot date (a game day) across several tasks. With
        `tasks`, that many tasks share the dates, and each date is one file.
        """
        part = LAYOUT[name][1]
        df = self._with_partition(name, df)
        if not part:
            return df.write
        laid = df.repartition(tasks, part) if tasks else df.hint("rebalance", part)
        return laid.write.partitionBy(part)

    def create(self, name: str) -> None:
        """Create the table empty if it does not exist yet."""
        empty = no_rows(self.spark, LAYOUT[name][0])
        self._writer(name, empty).mode("append").parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        self._writer(name, df).mode("append").parquet(self.path(name))

    def overwrite_partitions(self, name: str, df: DataFrame, tasks: int | None = None) -> None:
        """Replace exactly the partitions that df has rows for, with `tasks`
        tasks if given."""
        (self._writer(name, df, tasks).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self.path(name)))

    def truncate(self, name: str) -> None:
        """Remove every row, keeping the table and its schema. Nothing reads
        the table in this write, which replaces all partitions whatever the
        session's overwrite mode is. Given history stays as it is where it
        lies, and the journal tells this store not to read it any more."""
        if self.given.pop(name, None) is not None:
            self.record_step(None, EMPTIED + name, 0, None)
        empty = no_rows(self.spark, LAYOUT[name][0])
        (self._writer(name, empty).mode("overwrite")
         .option("partitionOverwriteMode", "static").parquet(self.path(name)))

    def count(self, name: str) -> int:
        return self.read(name).count()

    def record_step(self, run_date, step: str, rows: int, finished_at) -> None:
        """Append one line to the journal of completed steps."""
        row = self.spark.range(1).select(
            F.lit(run_date).cast("date").alias("run_date"), F.lit(step).alias("step"),
            F.lit(int(rows)).cast("bigint").alias("rows"),
            F.lit(finished_at).cast("timestamp_ntz").alias("finished_at"))
        self.append("journal", row)

    def steps_done(self, run_date) -> DataFrame:
        return self.read("journal").filter(F.col("run_date") == F.lit(run_date))

"""Shared pieces: reading tables, saving results, running a function over
texts, running totals over large groups, and joins with very frequent keys."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chaosledger.plans.store import work_folder
from chaosledger.sources.tables import table_path

# A key is very frequent when it holds at least this share of the rows, so
# there are at most 1 / HOT_SHARE such keys and they fit every task.
HOT_SHARE = 0.001
# Texts handed to Python at a time, so that long texts don't pile up.
ROWS_PER_BATCH = 1000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def saved(df: DataFrame, label: str) -> DataFrame:
    """df written once to the shared checkpoint folder and read back.

    Later uses read the same rows without recomputing them, the copy
    survives the loss of executors, and the optimizer knows its size.
    """
    path = work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which follows the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def free_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of df has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fraction(*columns: Column) -> Column:
    """A number from 0 up to 1 that depends on the columns only."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / F.lit(float(1 << 30))


def per_text(df: DataFrame, text: str, fields: str, start: Callable[[], Callable],
             keep: list[str] | None = None) -> DataFrame:
    """df with the columns `fields` (a schema string) computed from each text.

    `start` runs once in each task and returns a function from one text
    (None for null) to a tuple of the new values. With `keep`, only these of
    df's columns are returned, so that texts don't travel back.
    """
    keep = df.columns if keep is None else keep
    new = T.StructType.fromDDL(fields)
    schema = T.StructType([df.schema[c] for c in keep] + new.fields)
    new_arrow = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(at, ROWS_PER_BATCH)
                values = [function(x.as_py()) for x in batch.column(text)]
                columns = [pa.array([v[i] for v in values], f.type)
                           for i, f in enumerate(new_arrow)]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c) for c in keep], *columns], [*keep, *new_arrow.names])

    return df.mapInArrow(run, schema)


def running_total(df: DataFrame, keys: list[str], part: str, order: list[str],
                  weight: Column, name: str) -> DataFrame:
    """df with `name`: the weight of the rows before it among rows of equal keys.

    Rows go by `part`, then by `order`. Each (keys, part) is summed by
    itself and starts from the total of the parts before, so a key that
    holds most rows is spread over as many tasks as it has parts. keys and
    part must not be null.
    """
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*keys, part).agg(F.sum(weight).alias("_sum"))
    starts = sums.select(*keys, part, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = (Window.partitionBy(*keys, part).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.withColumn("_inside", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
            .join(starts, [*keys, part])
            .withColumn(name, F.col("_start") + F.col("_inside")).drop("_start", "_inside"))


def join_by_frequent_key(left: DataFrame, right: DataFrame, key: str, rows: str,
                         total: int) -> DataFrame:
    """left joined to right, which has one row for each key.

    right's column `rows` says how many rows of left have the key, out of
    `total`. The few keys with a large share go to every task, so their rows
    stay where they are; all others are joined by a shuffle.
    """
    hot = F.col(rows) >= max(2.0, HOT_SHARE * total)
    few = F.broadcast(right.filter(hot))
    return (left.join(few, key)
            .unionByName(left.join(few.select(key), key, "left_anti").join(right.filter(~hot), key)))

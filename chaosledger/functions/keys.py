"""Keys: sequential surrogate ids, insert-if-absent and upserts by key.

Parquet tables have no identity columns, MERGE or unique constraints, so
these are joins. Every operator here is exact at any size: none collects
rows to the driver or funnels an unbounded set into one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def sequence_ids(df: DataFrame, order: list, start, id_col: str,
                 id_type: str = "int") -> DataFrame:
    """Adds id_col = start + 1, start + 2, ... in `order`, without gaps.

    `order` must make rows distinct. The rows are range-partitioned and
    sorted once, saved to the
    checkpoint folder so both uses see the same partitions, and each row
    gets its partition's offset (a running total over one row per
    partition) plus its rank within the partition.
    """
    start = start if isinstance(start, Column) else F.lit(start)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (start + F.col("_offset") + rank).cast(id_type))
            .drop("_part", "_offset"))


def max_or_zero(df: DataFrame, c: str) -> Column:
    """The largest value of c, or 0 when df is empty, as a literal column.

    One aggregate whose single value comes back to the driver.
    """
    value = df.agg(F.max(c).alias("_m")).first()[0]
    return F.lit(value if value is not None else 0)


def keys_present(target: DataFrame, batch_keys: DataFrame, key: str = "test_id") -> DataFrame:
    """The distinct keys of batch_keys that the target already has.

    The target is scanned for one column. Spark sends the batch's keys to
    every task when their measured size allows, and shuffles otherwise.
    """
    return batch_keys.select(key).distinct().join(target.select(key), key, "left_semi")


def insert_if_absent(target: DataFrame, batch: DataFrame, key: str = "test_id") -> DataFrame:
    """Batch rows whose key the target lacks: the rows an insert that skips
    conflicting keys would add. The caller de-duplicates the batch first,
    so that one row per key is inserted."""
    return batch.join(keys_present(target, batch, key), key, "left_anti")


def upsert(target: DataFrame, batch: DataFrame, keys: list, update_columns: list,
           insert_defaults: dict | None = None, unique: bool = False) -> DataFrame:
    """Target with batch applied by key.

    A matched key takes the batch's value of each column in update_columns,
    NULL included, and keeps every other column. A new key is inserted with
    the batch's columns and `insert_defaults` for the rest. The choice is
    made on a match flag, not on NULLs. One full outer join on the keys.
    A batch that names a key twice is refused, as one SQL statement may
    not change a row twice; with `unique` the caller has made sure of that.
    """
    repeated = [] if unique else (batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).limit(1).collect())
    if repeated:
        raise ValueError(f"upsert batch repeats key {repeated[0].asDict()}")
    insert_defaults = insert_defaults or {}
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in target.columns
                               if c not in keys], F.lit(True).alias("_in_target"))
    b = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in batch.columns
                              if c not in keys], F.lit(True).alias("_in_batch"))
    j = t.join(b, keys, "full_outer")
    in_t = F.coalesce(F.col("_in_target"), F.lit(False))
    in_b = F.coalesce(F.col("_in_batch"), F.lit(False))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
            continue
        if c in batch.columns:
            new_value = F.col(f"_b_{c}")
        else:
            new_value = insert_defaults.get(c, F.lit(None))
            new_value = new_value if isinstance(new_value, Column) else F.lit(new_value)
        keep = F.col(f"_t_{c}")
        if c in update_columns:
            value = F.when(in_b, new_value).otherwise(keep)
        else:
            value = F.when(in_t, keep).otherwise(new_value)
        out.append(value.cast(target.schema[c].dataType).alias(c))
    return j.select(*out)

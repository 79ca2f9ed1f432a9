"""Reading the ledger's tables from a folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from chaosledger.schemas import INPUT_TABLES

TABLES = tuple(INPUT_TABLES)


def table_path(folder: str, name: str) -> str:
    """Path of table `name` inside `folder`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, read with its declared schema; a file whose
    types differ fails the read instead of changing types downstream."""
    schema = INPUT_TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))

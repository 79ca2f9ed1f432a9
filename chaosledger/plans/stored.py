"""A stored table that changes as a whole.

Parquet files can't be changed in place, and a table can't be overwritten
while it is read. Each change therefore writes the whole new table into a
folder of its own, and readers take the newest folder that Spark has marked as
complete. A call that is refused or stopped leaves the table as it was, and
queries under way keep reading the folder they began with. Older folders are
never removed here; delete them once nothing reads them. One writer at a time
is assumed; of two at once, one fails.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chaosledger.functions.keys import upsert
from chaosledger.plans.store import no_rows


class StoredTable:
    """The table in the folder `path`, with a declared schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _folders(self, pattern: str) -> list[int]:
        """Numbers of the versions for which `pattern` finds a file or folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/version=*{pattern}")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(int(str(f.getPath()).split("/version=")[1].split("/")[0]) for f in found or [])

    def read(self) -> DataFrame:
        """The newest complete version; empty if there is none."""
        complete = self._folders("/_SUCCESS")
        if not complete:
            return no_rows(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/version={complete[-1]}")

    def replace(self, rows: DataFrame) -> None:
        """Make rows the table's content. They may come from the table itself."""
        version = max(self._folders(""), default=0) + 1
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema])
        rows.write.parquet(f"{self.path}/version={version}")

    def upsert(self, records: DataFrame, unique_keys: list[str], update_columns: list[str] | None = None,
               defaults: dict | None = None) -> int:
        """Apply records by key, all or none. Returns how many there were.

        A record whose keys match a row overwrites the row's update_columns
        (default: all that records has but the keys), NULL included. Others
        are inserted, with `defaults` for columns that records lacks. A NULL
        or repeated key, or a column that the table lacks, is an error.
        """
        unknown = set(records.columns) - set(self.schema.fieldNames())
        if unknown or not set(unique_keys) <= set(records.columns):
            raise ValueError(f"records need the keys {unique_keys} and columns of the table, not {sorted(unknown)}")
        changed = [c for c in records.columns if c not in unique_keys] if update_columns is None else update_columns
        without_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in unique_keys])
        if not records.filter(without_key).isEmpty():
            raise ValueError(f"a record has no value for {unique_keys}")
        self.replace(upsert(self.read(), records, unique_keys, changed, defaults))
        return records.count()

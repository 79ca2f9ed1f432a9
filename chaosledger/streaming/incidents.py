"""A list of incidents that is kept current while runs stream in.

The runs seen so far are stored by start date, and so are their stretches of
failures. A micro-batch adds its new runs and finds the stretches of the dates it
touches anew, so a late run takes its place in time however late it arrives.
Every step can be repeated: known runs are skipped, and dates are replaced.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chaosledger.functions.keys import insert_if_absent
from chaosledger.operators.cleaning import clean_runs
from chaosledger.operators.incidents import failure_stretches, incidents
from chaosledger.plans.store import checkpointed, no_rows
from chaosledger.plans.stored import StoredTable
from chaosledger.schemas import FAILURE_STRETCHES, INCIDENT_RUNS, INCIDENTS
from chaosledger.streaming.runs import run_to_end

TABLES = {"runs": INCIDENT_RUNS, "stretches": FAILURE_STRETCHES}


class IncidentList:
    """Incidents of at least min_failures runs, stored below `root`.

    Each number of failures has a list and a stream progress of its own.
    """

    def __init__(self, spark: SparkSession, root: str, min_failures: int = 3):
        self.spark, self.min_failures = spark, min_failures
        self.root = f"{root.rstrip('/')}/min_failures={min_failures}"
        self.table = StoredTable(spark, f"{self.root}/incidents", INCIDENTS)
        for name, schema in TABLES.items():
            no_rows(spark, schema).write.mode("append").partitionBy("start_date").parquet(f"{self.root}/{name}")

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(f"{self.root}/{name}")

    def read(self) -> DataFrame:
        """The incidents as of the last micro-batch."""
        return self.table.read()

    def add(self, events: DataFrame) -> None:
        """Take in incoming records; of a run sent again the first valid one counts."""
        arrived = checkpointed(clean_runs(events).withColumn("start_date", F.to_date("start_time"))
                               .select(*INCIDENT_RUNS.fieldNames()))
        dates = [r[0] for r in arrived.select("start_date").distinct().collect()]
        if not dates:
            return
        fresh = insert_if_absent(self._stored("runs"), arrived)
        fresh.hint("rebalance", "start_date").write.mode("append").partitionBy("start_date").parquet(f"{self.root}/runs")
        touched = self._stored("runs").filter(F.col("start_date").isin(dates)).drop("start_date")
        (failure_stretches(touched, self.min_failures).hint("rebalance", "start_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("start_date").parquet(f"{self.root}/stretches"))
        self.table.replace(incidents(self._stored("stretches"), self.min_failures))

    def follow(self, source: DataFrame) -> None:
        """Take in what the stream of records holds beyond the saved progress."""
        run_to_end(source.writeStream.foreachBatch(lambda batch, batch_id: self.add(batch)), f"{self.root}/_stream")

"""Outages of several applications at the same time.

A failed run is an outage of its application from its start for its duration.
Outages are cut at full hours and merged within each hour, so that every
comparison stays within an hour and no task holds a whole day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chaosledger.operators.cleaning import CLEAN_RUNS_SQL
from chaosledger.operators.recovery import HOUR_US, hourly_failures


def merged_outages(runs: DataFrame) -> DataFrame:
    """(app_id, hour, begins, ends): stretches within an hour in which an
    application was down, none overlapping or touching. begins and ends are
    microseconds of the hour, which counts from 1970."""
    pieces = hourly_failures(runs)
    by_start = Window.partitionBy("app_id", "_hour").orderBy("_from")
    reach = F.max("_to").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("_from") > reach, F.lit(True)).cast("int")
    return (pieces.withColumn("_apart", apart).withColumn("_outage", F.sum("_apart").over(by_start))
            .groupBy("app_id", F.col("_hour").alias("hour"), "_outage")
            .agg(F.min("_from").alias("begins"), F.max("_to").alias("ends")).drop("_outage"))


def _moment(hour, us):
    """The wall-clock time so many microseconds into an hour."""
    return (F.timestamp_micros(hour * HOUR_US + us)).cast("timestamp_ntz")


def peak_outages(runs: DataFrame) -> DataFrame:
    """Per date, the most applications down at one moment: how many, since
    when, which, and for how long in all.

    A sweep over the hour's starts and ends keeps the number of applications
    down. Only the sweep's highest level of each hour goes on to the date.
    """
    outages = merged_outages(runs).withColumn("outage_date", F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")))
    ends = F.array(F.struct(F.col("begins").alias("at"), F.lit(1).alias("step")),
                   F.struct(F.col("ends").alias("at"), F.lit(-1).alias("step")))
    steps = (outages.select("outage_date", "hour", F.explode(ends).alias("end")).select("outage_date", "hour", "end.*")
             .groupBy("outage_date", "hour", "at").agg(F.sum("step").alias("step")))
    in_hour = Window.partitionBy("outage_date", "hour").orderBy("at")
    levels = (steps.withColumn("down", F.sum("step").over(in_hour))
              .withColumn("us", F.coalesce(F.lead("at").over(in_hour), F.lit(HOUR_US)) - F.col("at"))
              .groupBy("outage_date", "hour", "down").agg(F.min("at").alias("at"), F.sum("us").alias("us")))
    highest = levels.groupBy("outage_date", "down").agg(F.min(F.struct("hour", "at")).alias("first"), F.sum("us").alias("us"))
    peaks = highest.groupBy("outage_date").agg(F.max(F.struct("down", "first", "us")).alias("peak")).select(
        "outage_date", F.col("peak.down").alias("down"), "peak.first.hour", "peak.first.at", "peak.us")
    under_way = (F.col("begins") <= F.col("at")) & (F.col("at") < F.col("ends"))
    return (outages.drop("outage_date").join(peaks, "hour").filter(under_way).groupBy("outage_date")
            .agg(F.first("down").cast("int").alias("peak_apps"), F.first(_moment(F.col("hour"), F.col("at"))).alias("peak_from"),
                 F.sort_array(F.collect_set("app_id")).alias("app_ids"), F.first("us").alias("peak_us")))


def joint_outages(runs: DataFrame) -> DataFrame:
    """Per pair of applications that were ever down together: in how many
    stretches, for how long, and how many times longer than if their outages
    were independent.

    Pairs meet within an hour only. A stretch that goes on over a full hour
    is then counted once.
    """
    outages = merged_outages(runs)
    down = outages.groupBy("app_id").agg(F.sum(F.col("ends") - F.col("begins")).alias("down_us"),
                                         F.min(F.col("hour") * HOUR_US + F.col("begins")).alias("first_us"),
                                         F.max(F.col("hour") * HOUR_US + F.col("ends")).alias("last_us"))
    span = down.agg((F.max("last_us") - F.min("first_us")).alias("span_us"))
    a, b = (outages.select("hour", F.col("app_id").alias(f"app_id_{x}"), F.col("begins").alias(f"begins_{x}"),
                           F.col("ends").alias(f"ends_{x}")) for x in "ab")
    both = (a.join(b, "hour").filter("app_id_a < app_id_b AND begins_a < ends_b AND begins_b < ends_a")
            .groupBy("app_id_a", "app_id_b", "hour").agg(
                F.count(F.lit(1)).alias("stretches"), F.min(F.greatest("begins_a", "begins_b")).alias("first"),
                F.max(F.least("ends_a", "ends_b")).alias("last"),
                F.sum(F.least("ends_a", "ends_b") - F.greatest("begins_a", "begins_b")).alias("us")))
    by_hour = Window.partitionBy("app_id_a", "app_id_b").orderBy("hour")
    goes_on = ((F.col("first") == 0) & (F.lag("last").over(by_hour) == HOUR_US)
               & (F.lag("hour").over(by_hour) == F.col("hour") - 1))
    pairs = both.withColumn("goes_on", goes_on).groupBy("app_id_a", "app_id_b").agg(
        (F.sum("stretches") - F.count_if("goes_on")).alias("joint_outages"), F.sum("us").alias("joint_us"))
    for x in "ab":
        pairs = pairs.join(down.select(F.col("app_id").alias(f"app_id_{x}"), F.col("down_us").alias(f"down_{x}")), f"app_id_{x}")
    lift = F.col("joint_us").cast("double") * F.col("span_us") / (F.col("down_a").cast("double") * F.col("down_b"))
    return pairs.crossJoin(F.broadcast(span)).select("app_id_a", "app_id_b", "joint_outages", "joint_us", lift.alias("lift"))


# Expected-result SQL (DuckDB) over view run_events: outages merged over the whole
# time, and compared moment by moment.

_OUTAGES_SQL = (
    "f AS (SELECT app_id, epoch_us(start_time) AS s, epoch_us(start_time) + duration_ms::BIGINT * 1000 AS e"
    f" FROM ({CLEAN_RUNS_SQL}) WHERE status = 'failed'),"
    " r AS (SELECT *, max(e) OVER (PARTITION BY app_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING"
    " AND 1 PRECEDING) AS reach FROM f),"
    " g AS (SELECT *, count(*) FILTER (WHERE reach IS NULL OR s > reach) OVER (PARTITION BY app_id ORDER BY s, e"
    " ROWS UNBOUNDED PRECEDING) AS k FROM r),"
    " o AS (SELECT app_id, min(s) AS s, max(e) AS e FROM g GROUP BY app_id, k)"
)
_DAY = 24 * HOUR_US

PEAK_OUTAGES_SQL = (
    f"WITH {_OUTAGES_SQL}, d AS (SELECT *, unnest(range(s // {_DAY}, (e - 1) // {_DAY} + 1)) AS day FROM o),"
    f" p AS (SELECT app_id, day, greatest(s, day * {_DAY}) AS s, least(e, (day + 1) * {_DAY}) AS e FROM d),"
    " t AS (SELECT DISTINCT day, s AS since FROM p UNION SELECT DISTINCT day, e FROM p),"
    " n AS (SELECT day, since, lead(since) OVER (PARTITION BY day ORDER BY since) AS until FROM t),"
    " c AS (SELECT n.day, since, until, count(*) AS down, list(app_id ORDER BY app_id) AS ids FROM n"
    " JOIN p ON p.day = n.day AND p.s <= since AND since < p.e GROUP BY ALL),"
    " m AS (SELECT day, max(down) AS most FROM c GROUP BY day)"
    " SELECT DATE '1970-01-01' + CAST(c.day AS INTEGER) AS outage_date, any_value(down) AS peak_apps,"
    " make_timestamp(min(since)) AS peak_from, arg_min(ids, since) AS app_ids, CAST(sum(until - since) AS BIGINT) AS peak_us"
    " FROM c JOIN m ON c.day = m.day AND down = most GROUP BY c.day"
)

JOINT_OUTAGES_SQL = (
    f"WITH {_OUTAGES_SQL}, t AS (SELECT app_id, sum(e - s)::DOUBLE AS down FROM o GROUP BY app_id),"
    " w AS (SELECT max(e) - min(s) AS span FROM o)"
    " SELECT a.app_id AS app_id_a, b.app_id AS app_id_b, count(*) AS joint_outages,"
    " CAST(sum(least(a.e, b.e) - greatest(a.s, b.s)) AS BIGINT) AS joint_us,"
    " sum(least(a.e, b.e) - greatest(a.s, b.s))::DOUBLE * any_value(span) / (any_value(x.down) * any_value(y.down)) AS lift"
    " FROM o a JOIN o b ON a.app_id < b.app_id AND a.s < b.e AND b.s < a.e"
    " JOIN t x ON x.app_id = a.app_id JOIN t y ON y.app_id = b.app_id CROSS JOIN w GROUP BY 1, 2"
)

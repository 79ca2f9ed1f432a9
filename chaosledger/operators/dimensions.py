"""Maintenance of the applications dimension from its change feed.

The change feed names applications by id, or, for applications not yet
registered, by name alone. Results carry the new table, the rejected
changes with a reason, and the number of rows written.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chaosledger import schemas
from chaosledger.functions.keys import max_or_zero, sequence_ids, upsert
from chaosledger.plans.store import checkpointed
from chaosledger.plans.stored import StoredTable
from chaosledger.schemas import APP_COLUMNS

SUPPLIED_COLUMNS = ("app_name", "rto_requirement_minutes", "is_critical", "owner_team")


@dataclass
class DimensionUpdate:
    """Applications after a change, the rejected changes and rows written."""

    table: DataFrame
    quarantine: DataFrame
    rows_written: DataFrame


def _as_column(ts) -> Column:
    return ts if isinstance(ts, Column) else F.lit(ts).cast("timestamp_ntz")


def _quarantine(changes: DataFrame, reason: str) -> DataFrame:
    return changes.select("change_id", "app_id", "app_name", F.lit(reason).alias("reason"))


def seed_dimensions(apps: DataFrame, changes: DataFrame, load_ts) -> DimensionUpdate:
    """Insert applications named in the feed without an id, by name.

    Per name the earliest candidate (smallest change_id) stands; it is
    inserted when apps lacks the name, compared exactly. A standing
    candidate without an RTO is quarantined and takes no id. New ids follow
    the largest existing id in change_id order.
    """
    load_ts = _as_column(load_ts)
    candidates = changes.filter(F.col("app_id").isNull())
    first = Window.partitionBy("app_name").orderBy("change_id")
    standing = (candidates.withColumn("_rank", F.row_number().over(first))
                .filter(F.col("_rank") == 1).drop("_rank"))
    new_names = standing.join(apps.select("app_name"), "app_name", "left_anti")
    missing_rto = new_names.filter(F.col("rto_requirement_minutes").isNull())
    accepted = new_names.filter(F.col("rto_requirement_minutes").isNotNull())
    numbered = sequence_ids(accepted, ["change_id"], max_or_zero(apps, "app_id"), "app_id")
    inserted = numbered.select(
        "app_id", "app_name", "rto_requirement_minutes", "is_critical", "owner_team",
        F.lit(None).cast("string").alias("description"),
        load_ts.alias("created_at"), load_ts.alias("updated_at"),
    )
    table = apps.select(*APP_COLUMNS).unionByName(inserted)
    return DimensionUpdate(
        table=table,
        quarantine=_quarantine(missing_rto, "missing rto_requirement_minutes"),
        rows_written=inserted.agg(F.count(F.lit(1)).alias("rows_inserted")),
    )


def _winning_changes(changes: DataFrame) -> DataFrame:
    latest = Window.partitionBy("app_id").orderBy(F.desc("change_id"))
    return (changes.filter(F.col("app_id").isNotNull())
            .withColumn("_rank", F.row_number().over(latest))
            .filter(F.col("_rank") == 1).drop("_rank"))


def _apply_changes(apps: DataFrame, accepted: DataFrame, update_columns, load_ts: Column):
    batch = accepted.select("app_id", *SUPPLIED_COLUMNS)
    return upsert(apps.select(*APP_COLUMNS), batch, ["app_id"], list(update_columns),
                  insert_defaults={"description": None, "created_at": load_ts,
                                   "updated_at": load_ts})


def _clashing_changes(result: DataFrame, naming: DataFrame) -> DataFrame:
    """Ids of changes that set a name which another resulting row has too."""
    taken = (result.groupBy("app_name").agg(F.count(F.lit(1)).alias("_holders"))
             .filter(F.col("_holders") > 1).select("app_name"))
    return naming.join(taken, "app_name", "left_semi").select("app_id")


def _update_apps(apps: DataFrame, changes: DataFrame, load_ts, update_columns) -> DimensionUpdate:
    """Apply the winning changes; a change whose new name is taken is left out.

    Leaving a change out keeps an old name, which may clash with another
    change, so the check is repeated until it finds nothing new. Only a
    change that sets a new name can be at fault.
    """
    load_ts = _as_column(load_ts)
    winners = checkpointed(_winning_changes(changes))
    missing_rto = winners.filter(F.col("rto_requirement_minutes").isNull())
    accepted = winners.filter(F.col("rto_requirement_minutes").isNotNull())
    old = apps.select("app_id", F.col("app_name").alias("_old_name"), F.lit(True).alias("_exists"))
    renames = ~F.col("app_name").eqNullSafe(F.col("_old_name")) & F.lit("app_name" in update_columns)
    clashes = accepted.limit(0)
    while True:
        table = _apply_changes(apps, accepted, update_columns, load_ts)
        naming = accepted.join(old, "app_id", "left").filter(F.col("_exists").isNull() | renames)
        at_fault = checkpointed(_clashing_changes(table, naming))
        if at_fault.isEmpty():
            break
        clashes = clashes.unionByName(accepted.join(at_fault, "app_id", "left_semi"))
        accepted = checkpointed(accepted.join(at_fault, "app_id", "left_anti"))
    quarantine = _quarantine(missing_rto, "missing rto_requirement_minutes").unionByName(
        _quarantine(clashes, "app_name already taken"))
    return DimensionUpdate(
        table=table, quarantine=quarantine,
        rows_written=accepted.agg(F.count(F.lit(1)).alias("rows_upserted")),
    )


def upsert_records(apps: DataFrame, changes: DataFrame, load_ts) -> DimensionUpdate:
    """Apply the latest change per application id: an existing application
    takes name, RTO, criticality and owner team, NULL included, and keeps
    its other columns; a new id is inserted. A change without an RTO, or
    whose name another resulting row has, is quarantined."""
    return _update_apps(apps, changes, load_ts, SUPPLIED_COLUMNS)


def upsert_columns(apps: DataFrame, changes: DataFrame, load_ts) -> DimensionUpdate:
    """As upsert_records, but an existing application takes only its RTO
    and owner team; new ids are inserted whole."""
    return _update_apps(apps, changes, load_ts, ("rto_requirement_minutes", "owner_team"))


HISTORY = T.StructType([
    T.StructField("app_id", T.IntegerType()), T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()), *[schemas.APPS[c] for c in SUPPLIED_COLUMNS]])
SETTINGS = T.StructType([
    T.StructField("app_id", T.IntegerType()), T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("change_id", T.LongType()), *[schemas.APPS[c] for c in SUPPLIED_COLUMNS]])


def versions(settings: DataFrame) -> DataFrame:
    """What held when: one row per version of an application, from valid_from
    until before valid_to. A setting equal to the one before it makes none."""
    by_time = Window.partitionBy("app_id").orderBy(F.asc_nulls_first("changed_at"))
    values = F.struct(*SUPPLIED_COLUMNS)
    changed = F.row_number().over(by_time).eqNullSafe(F.lit(1)) | ~F.lag(values).over(by_time).eqNullSafe(values)
    return (settings.withColumn("_changed", changed).filter("_changed")
            .withColumn("valid_to", F.lead("changed_at").over(by_time))
            .select("app_id", F.col("changed_at").alias("valid_from"), "valid_to", *SUPPLIED_COLUMNS))


def update_history(settings: StoredTable, history: StoredTable, apps: DataFrame, changes: DataFrame) -> DataFrame:
    """Bring the stored history up to date with a feed of changes, and return
    the rejected ones.

    `settings` keeps every setting with its time, so a change that arrives
    late takes its place in time, however the feed is spread over calls. The
    given applications are the first versions; they hold from the beginning.
    Of several changes at one instant the greatest change_id counts.
    """
    feed = changes.filter("app_id IS NOT NULL")
    known = settings.read()
    first = apps.select("app_id", F.lit(None).cast("timestamp_ntz").alias("changed_at"),
                        F.lit(None).cast("bigint").alias("change_id"), *SUPPLIED_COLUMNS)
    first = first.join(known.filter("changed_at IS NULL").select("app_id"), "app_id", "left_anti")
    new = feed.filter("rto_requirement_minutes IS NOT NULL AND changed_at IS NOT NULL").select(*SETTINGS.fieldNames())
    last = Window.partitionBy("app_id", "changed_at").orderBy(F.desc_nulls_last("change_id"))
    settings.replace(known.unionByName(first).unionByName(new).withColumn("_rank", F.row_number().over(last))
                     .filter("_rank = 1").drop("_rank"))
    history.replace(versions(settings.read()))
    return _quarantine(feed.filter("rto_requirement_minutes IS NULL"), "missing rto_requirement_minutes").unionByName(
        _quarantine(feed.filter("rto_requirement_minutes IS NOT NULL AND changed_at IS NULL"), "missing changed_at"))


def stale_staged_names(staged: DataFrame, apps: DataFrame, current: DataFrame) -> DataFrame:
    """Applications whose staged runs carry a name the feed has since replaced.

    Runs are counted per application first, so the joins see one row per
    application. Names are compared exactly; NULL differs from a value.
    """
    per_app = staged.groupBy("app_id").agg(F.count(F.lit(1)).alias("staged_rows"))
    was = apps.select("app_id", F.col("app_name").alias("staged_name"))
    now = current.select("app_id", F.col("app_name").alias("current_name"))
    j = per_app.join(was, "app_id", "left").join(now, "app_id", "left")
    return (j.filter(~F.col("staged_name").eqNullSafe(F.col("current_name")))
            .select("app_id", "staged_name", "current_name", "staged_rows"))


# Expected-result SQL (DuckDB) over views apps, app_changes and loaded_runs. The
# load time is the newest change in the feed, as the entry points default.

_FEED_TIME = "(SELECT max(changed_at) FROM app_changes)"
_APP_SELECT = ("app_id, app_name, rto_requirement_minutes, is_critical, owner_team,"
               " description, created_at, updated_at")

SEED_DIMENSIONS_SQL = (
    "WITH cand AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_name"
    " ORDER BY change_id) AS _r FROM app_changes WHERE app_id IS NULL) WHERE _r = 1),"
    " new AS (SELECT * FROM cand c WHERE NOT EXISTS (SELECT 1 FROM apps a"
    " WHERE a.app_name = c.app_name) AND rto_requirement_minutes IS NOT NULL)"
    f" SELECT {_APP_SELECT} FROM apps UNION ALL SELECT CAST((SELECT max(app_id) FROM apps)"
    " + row_number() OVER (ORDER BY change_id) AS INTEGER), app_name,"
    " rto_requirement_minutes, is_critical, owner_team, NULL,"
    f" {_FEED_TIME}, {_FEED_TIME} FROM new"
)


def _upsert_sql(update_columns) -> str:
    def pick(c):
        if c in update_columns:
            return f"CASE WHEN x.app_id IS NOT NULL THEN x.{c} ELSE a.{c} END AS {c}"
        return f"CASE WHEN a.app_id IS NOT NULL THEN a.{c} ELSE x.{c} END AS {c}"

    def applied(changes: str) -> str:
        return (
            f"SELECT coalesce(a.app_id, x.app_id) AS app_id, {pick('app_name')},"
            f" {pick('rto_requirement_minutes')}, {pick('is_critical')}, {pick('owner_team')},"
            " a.description,"
            f" CASE WHEN a.app_id IS NOT NULL THEN a.created_at ELSE {_FEED_TIME} END"
            " AS created_at,"
            f" CASE WHEN a.app_id IS NOT NULL THEN a.updated_at ELSE {_FEED_TIME} END"
            " AS updated_at, x.app_id IS NOT NULL AS _changed"
            f" FROM apps a FULL OUTER JOIN ({changes}) x ON a.app_id = x.app_id"
        )

    winners = ("SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY"
               " change_id DESC) AS _r FROM app_changes WHERE app_id IS NOT NULL) WHERE _r = 1"
               " AND rto_requirement_minutes IS NOT NULL")
    first = applied(winners)
    clashes = (f"SELECT app_id FROM ({first}) WHERE _changed AND app_name IN (SELECT app_name"
               f" FROM ({first}) GROUP BY app_name HAVING count(*) > 1)")
    accepted = f"SELECT * FROM ({winners}) WHERE app_id NOT IN ({clashes})"
    return f"SELECT {_APP_SELECT} FROM ({applied(accepted)})"


UPSERT_RECORDS_SQL = _upsert_sql(SUPPLIED_COLUMNS)

UPSERT_COLUMNS_SQL = _upsert_sql(("rto_requirement_minutes", "owner_team"))

APPLICATION_HISTORY_SQL = (
    "WITH s AS (SELECT app_id, NULL::TIMESTAMP AS valid_from, app_name, rto_requirement_minutes, is_critical,"
    " owner_team FROM apps UNION ALL SELECT app_id, changed_at, app_name, rto_requirement_minutes, is_critical,"
    " owner_team FROM app_changes WHERE app_id IS NOT NULL AND rto_requirement_minutes IS NOT NULL"
    " QUALIFY row_number() OVER (PARTITION BY app_id, changed_at ORDER BY change_id DESC) = 1),"
    " v AS (SELECT * FROM s WINDOW w AS (PARTITION BY app_id ORDER BY valid_from NULLS FIRST)"
    " QUALIFY row_number() OVER w = 1 OR"
    " lag((app_name, rto_requirement_minutes, is_critical, owner_team)::VARCHAR) OVER w"
    " <> (app_name, rto_requirement_minutes, is_critical, owner_team)::VARCHAR)"
    " SELECT *, lead(valid_from) OVER (PARTITION BY app_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM v"
)

STALE_STAGED_NAMES_SQL = (
    f"WITH cur AS ({UPSERT_RECORDS_SQL}), per AS (SELECT app_id, count(*) AS n"
    " FROM loaded_runs GROUP BY app_id)"
    " SELECT p.app_id, a.app_name AS staged_name, c.app_name AS current_name,"
    " p.n AS staged_rows FROM per p LEFT JOIN apps a ON p.app_id = a.app_id"
    " LEFT JOIN cur c ON p.app_id = c.app_id WHERE a.app_name IS DISTINCT FROM c.app_name"
)

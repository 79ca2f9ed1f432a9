"""Ingestion of run payloads delivered as JSON text.

Each body is checked against a declared field list, never an inferred
schema: it must be one JSON object without repeated keys, carry every
required field, and give ids and duration as JSON integers. Accepted bodies
become typed runs; the others go to quarantine with the first reason that
applies.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chaosledger.functions.json import (duplicate_keys_last_wins, has_repeated_key, int_field, is_integer,
                                        is_json_text, json_type, string_field)
from chaosledger.functions.timestamps import parse_wallclock
from chaosledger.schemas import STATUSES

# The declared payload: field name and the JSON type it must have. The
# first seven are required and must not be null.
PAYLOAD_FIELDS = (
    ("test_id", "string"),
    ("app_id", "integer"),
    ("scenario_id", "integer"),
    ("start_time", "string"),
    ("end_time", "string"),
    ("duration_ms", "integer"),
    ("status", "string"),
    ("error_message", "string"),
    ("metadata", "object"),
)
REQUIRED_FIELDS = tuple(name for name, _ in PAYLOAD_FIELDS[:7])
INTEGER_FIELDS = tuple(name for name, kind in PAYLOAD_FIELDS if kind == "integer")

ACCEPTED = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("test_id", T.StringType()),
    T.StructField("app_id", T.IntegerType()),
    T.StructField("scenario_id", T.IntegerType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("failure_reason", T.StringType()),
    T.StructField("retry_count", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# Reasons in the order they are tested; a payload gets the first that applies.
REASONS = ("unparseable", "repeated_key", "missing_field", "wrong_type", "invalid_value")


@dataclass
class PayloadIngest:
    """Accepted runs and quarantined payloads (payload_id, source, reason)."""

    accepted: DataFrame
    quarantine: DataFrame


def _present(v: Column, key: str) -> Column:
    t = json_type(v, key)
    return t.isNotNull() & (t != "VOID")


def _reason(body: Column, v: Column) -> Column:
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT") & is_json_text(body),
                           F.lit(False))
    repeated = has_repeated_key(body) | has_repeated_key(body, "$.metadata")
    missing = F.lit(False)
    for name in REQUIRED_FIELDS:
        missing = missing | ~_present(v, name)
    wrong = F.lit(False)
    for name in INTEGER_FIELDS:
        wrong = wrong | ~is_integer(v, name) | F.try_variant_get(v, f"$.{name}", "int").isNull()
    status = F.try_variant_get(v, "$.status", "string")
    invalid = (
        (F.try_variant_get(v, "$.app_id", "int") <= 0)
        | (F.try_variant_get(v, "$.duration_ms", "int") <= 0)
        | ~F.coalesce((json_type(v, "status") == "STRING") & status.isin(*STATUSES),
                      F.lit(False))
        | parse_wallclock(string_field(v, "start_time")).isNull()
        | parse_wallclock(string_field(v, "end_time")).isNull()
    )
    return (F.when(~is_object, "unparseable")
            .when(repeated, "repeated_key")
            .when(missing, "missing_field")
            .when(wrong, "wrong_type")
            .when(invalid, "invalid_value"))


def ingest_run_payloads(payloads: DataFrame) -> PayloadIngest:
    """Type-check and validate JSON run payloads.

    Bodies are parsed once into a variant; a repeated key parses (its last
    value wins) so that it can be reported as such rather than as
    unparseable. Extra keys are ignored and repeated test ids are kept.
    """
    with duplicate_keys_last_wins(payloads.sparkSession):
        v = F.try_parse_json("body")
        parsed = payloads.select("payload_id", "source", "received_at", "body",
                                 v.alias("_v"))
        v = F.col("_v")
        # The reason comes out of a one-row generator: a filter on a
        # generator's output stays above it, so the checks read the single
        # parse instead of being copied, each with its own parse, into the
        # filter.
        checked = parsed.select(
            "payload_id", "source", "received_at", "_v",
            F.inline(F.array(F.struct(_reason(F.col("body"), v).alias("_reason")))))
        meta = F.try_variant_get(v, "$.metadata", "variant")
        accepted = checked.filter(F.col("_reason").isNull()).select(
            "payload_id",
            F.try_variant_get(v, "$.test_id", "string").alias("test_id"),
            int_field(v, "app_id").alias("app_id"),
            int_field(v, "scenario_id").alias("scenario_id"),
            parse_wallclock(string_field(v, "start_time")).alias("start_time"),
            parse_wallclock(string_field(v, "end_time")).alias("end_time"),
            int_field(v, "duration_ms").alias("duration_ms"),
            string_field(v, "status").alias("status"),
            string_field(v, "error_message").alias("error_message"),
            string_field(meta, "failure_reason").alias("failure_reason"),
            int_field(meta, "retry_count").alias("retry_count"),
            "received_at",
        )
        quarantine = checked.filter(F.col("_reason").isNotNull()).select(
            "payload_id", "source", F.col("_reason").alias("reason"))
    return PayloadIngest(accepted=accepted, quarantine=quarantine)


def payload_type_errors(payloads: DataFrame) -> DataFrame:
    """Rejected payloads per source and reason."""
    q = ingest_run_payloads(payloads).quarantine
    return q.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rejected"))


# Expected-result SQL (DuckDB) over a view run_payloads. Bodies with a repeated
# key are rejected before any value is read, so the engines' different
# handling of repeated keys does not matter here.

def _duck_type(path: str) -> str:
    return f"json_type(jb, '{path}')"


def _duck_int(path: str) -> str:
    return (f"(CASE WHEN {_duck_type(path)} IN ('UBIGINT', 'BIGINT')"
            f" THEN TRY_CAST(json_extract(jb, '{path}') AS INTEGER) END)")


def _duck_str(path: str) -> str:
    return f"(CASE WHEN {_duck_type(path)} = 'VARCHAR' THEN json_extract_string(jb, '{path}') END)"


def _duck_repeated(path: str) -> str:
    keys = f"json_keys(jb, '{path}')"
    return (f"coalesce({_duck_type(path)} = 'OBJECT' AND len({keys})"
            f" <> len(list_distinct({keys})), false)")


_MISSING = " OR ".join(f"coalesce({_duck_type('$.' + k)}, 'NULL') = 'NULL'"
                       for k in REQUIRED_FIELDS)
_WRONG = " OR ".join(f"{_duck_int('$.' + k)} IS NULL" for k in INTEGER_FIELDS)


def _payload_reasons_sql() -> str:
    from chaosledger.operators.cleaning import duckdb_wallclock
    invalid = (f"{_duck_int('$.app_id')} <= 0 OR {_duck_int('$.duration_ms')} <= 0"
               f" OR coalesce({_duck_str('$.status')} NOT IN ('passed', 'failed'), true)"
               f" OR {duckdb_wallclock(_duck_str('$.start_time'))} IS NULL"
               f" OR {duckdb_wallclock(_duck_str('$.end_time'))} IS NULL")
    return (
        "SELECT *, CASE WHEN NOT coalesce(json_type(jb) = 'OBJECT', false) THEN 'unparseable'"
        f" WHEN {_duck_repeated('$')} OR {_duck_repeated('$.metadata')} THEN 'repeated_key'"
        f" WHEN {_MISSING} THEN 'missing_field' WHEN {_WRONG} THEN 'wrong_type'"
        f" WHEN {invalid} THEN 'invalid_value' END AS reason FROM (SELECT *,"
        " CASE WHEN json_valid(body) THEN body END AS jb FROM run_payloads)"
    )


def _accepted_sql() -> str:
    from chaosledger.operators.cleaning import duckdb_wallclock
    return (
        "SELECT payload_id, json_extract_string(jb, '$.test_id') AS test_id,"
        f" {_duck_int('$.app_id')} AS app_id, {_duck_int('$.scenario_id')} AS scenario_id,"
        f" {duckdb_wallclock(_duck_str('$.start_time'))} AS start_time,"
        f" {duckdb_wallclock(_duck_str('$.end_time'))} AS end_time,"
        f" {_duck_int('$.duration_ms')} AS duration_ms, {_duck_str('$.status')} AS status,"
        f" {_duck_str('$.error_message')} AS error_message,"
        f" {_duck_str('$.metadata.failure_reason')} AS failure_reason,"
        f" {_duck_int('$.metadata.retry_count')} AS retry_count, received_at"
        f" FROM ({_payload_reasons_sql()}) WHERE reason IS NULL"
    )


INGEST_RUN_PAYLOADS_SQL = _accepted_sql()

PAYLOAD_TYPE_ERRORS_SQL = (
    f"SELECT source, reason, count(*) AS rejected FROM ({_payload_reasons_sql()})"
    " WHERE reason IS NOT NULL GROUP BY source, reason"
)

"""Reading fields out of JSON text.

JSON is parsed into Spark's variant type so that the JSON type of a value
(string, integer, decimal, boolean) can be inspected. Whether a repeated
object key is an error or resolves to its last value is a session setting
that Spark reads when an expression is built, so builders of such
expressions run inside `duplicate_keys_last_wins`.
"""

from contextlib import contextmanager

from pyspark.sql import Column
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from chaosledger.functions import as_column

_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")



@contextmanager
def duplicate_keys_last_wins(spark: SparkSession):
    """Build JSON expressions for which a repeated key takes its last value."""
    old = spark.conf.get(_DUPLICATE_KEYS, "false")
    spark.conf.set(_DUPLICATE_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(_DUPLICATE_KEYS, old)


def is_json_text(c) -> Column:
    """True when the text is one valid JSON value, NULL for NULL text. Use
    inside `duplicate_keys_last_wins` so that a repeated key stays valid.

    The parser ignores what follows a value. Inside an array and inside an
    object, anything after the value is an error in one of the two.
    """
    c = as_column(c)
    inside = [F.try_parse_json(F.concat(F.lit(a), c, F.lit(b))).isNotNull()
              for a, b in (("[", "]"), ('{"x":', "}"))]
    return F.when(c.isNotNull(), inside[0] & inside[1])


def has_repeated_key(c, path: str = "$") -> Column:
    """True when the JSON object at `path` names a key twice."""
    obj = as_column(c) if path == "$" else F.get_json_object(as_column(c), path)
    keys = F.json_object_keys(obj)
    return F.coalesce(F.size(keys) != F.size(F.array_distinct(keys)), F.lit(False))


def json_type(v: Column, key: str) -> Column:
    """Spark's name for the JSON type of a top-level key of a variant."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{key}", "variant"))


def string_field(v: Column, key: str) -> Column:
    """The value of a top-level key of a variant when it is a JSON string."""
    return F.when(json_type(v, key) == "STRING", F.try_variant_get(v, f"$.{key}", "string"))


def int_field(v: Column, key: str) -> Column:
    """The value of a top-level key of a variant when it is a JSON integer
    that fits an int; 12.0, "12" and true give NULL."""
    return F.when(json_type(v, key).isin(*_INTEGER_TYPES),
                  F.try_variant_get(v, f"$.{key}", "int"))


def is_integer(v: Column, key: str) -> Column:
    """True when a top-level key of a variant holds a JSON integer."""
    return F.coalesce(json_type(v, key).isin(*_INTEGER_TYPES), F.lit(False))

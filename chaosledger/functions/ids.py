"""Run identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chaosledger.functions import as_column

# A run id is a UUID: 32 hex digits, plain or hyphenated 8-4-4-4-12, any case.
UUID_TEXT = (
    r"^(?i)(?:[0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})\z"
)



def is_uuid(c) -> Column:
    """True when the text is a UUID; NULL for NULL input."""
    return as_column(c).rlike(UUID_TEXT)


def canonical_uuid(c, validated: bool = False) -> Column:
    """Lower-case hyphenated form of a UUID, NULL when the text is not one.
    With validated, the caller has already kept only UUIDs, and the pattern
    is not tested again."""
    c = as_column(c)
    h = F.lower(F.regexp_replace(c, "-", ""))
    canonical = F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12))
    return canonical if validated else F.when(is_uuid(c), canonical)

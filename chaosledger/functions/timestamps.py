"""Parsing and rendering of wall-clock timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chaosledger.functions import as_column

# ISO 8601 date-time as runs arrive: date, 'T' or one space, time, an optional
# fraction of up to six digits and an optional 'Z' or +-HH:MM offset. The
# offset is dropped and the wall-clock time kept. \z anchors at the very end,
# so a trailing newline does not match.
ISO_DATETIME = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|[+-]\d{2}:\d{2})?\z"
)


def parse_wallclock(c) -> Column:
    """Text to timestamp_ntz, or NULL when the text is not an ISO date-time.

    The pattern admits only the accepted layouts; Spark's cast to
    timestamp_ntz then drops any offset, keeping the wall-clock time, and
    gives NULL for impossible values (month 13, 31 September, hour 24).
    """
    c = as_column(c)
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp_ntz"))


def format_wallclock(c) -> Column:
    """timestamp_ntz to ISO text with six fraction digits and no offset.

    Built from the value's own text, which no session time zone changes.
    """
    text = as_column(c).cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."),
                    F.rpad(F.substring(text, 21, 6), 6, "0"))

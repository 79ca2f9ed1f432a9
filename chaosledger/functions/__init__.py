"""Column expressions shared by the ledger's operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c) -> Column:
    """A column given by name or already as a Column."""
    return F.col(c) if isinstance(c, str) else c

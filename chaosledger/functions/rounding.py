"""The two rounding rules of the ledger.

The mart rounds doubles half to even after scaling by 100, as the loader
always has. Reports round exact ratios half away from zero. Both are built
from integer and decimal arithmetic so that results do not depend on the
order in which partitions are combined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chaosledger.functions import as_column



def round2_half_even(x) -> Column:
    """Round a double to two decimals: x * 100 to the nearest integer, ties
    to even, then divided by 100."""
    return F.rint(as_column(x) * 100) / 100


def ratio_half_up(num, den, scale: int = 2, factor: int = 1,
                  precision: int = 20) -> Column:
    """factor * num / den rounded half away from zero to `scale` decimals,
    computed exactly on integers; NULL when den is 0 or NULL.

    num and den are integral columns. The quotient is formed as
    (2 * |n| * 10^scale + d) div (2 * d), which is the exact rounded value
    scaled by 10^scale, and then turned into a decimal.
    """
    n = as_column(num).cast("decimal(38,0)") * F.lit(factor * 10 ** scale)
    d = as_column(den).cast("decimal(38,0)")
    d = F.when(d != 0, d)
    sign = F.when(n * d < 0, F.lit(-1)).otherwise(F.lit(1))
    scaled = F.floor((F.abs(n) * 2 + F.abs(d)) / (F.abs(d) * 2))
    value = (scaled * sign).cast(f"decimal({precision},0)") / F.lit(10 ** scale)
    return value.cast(f"decimal({precision},{scale})")


def percent_half_up(part, whole, precision: int = 5) -> Column:
    """100 * part / whole, rounded half away from zero to two decimals."""
    return ratio_half_up(part, whole, scale=2, factor=100, precision=precision)

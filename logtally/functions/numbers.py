"""Integer arithmetic that stays exact beyond the 53-bit precision of a double."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Return the ceiling of ``dividend / divisor``. The dividend must be non-negative."""
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))

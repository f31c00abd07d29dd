"""Exact money arithmetic.

Raw amounts are integer cents.  Converting with ``col / 100.0`` would give a
double; these helpers stay in decimals end to end, so sums are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Type of summed money in every mart.
MONEY = DecimalType(38, 2)


def cents_to_dollars(cents: Column | str, scale: int = 2) -> Column:
    """Integer cents as an exact ``decimal(16, scale)``; NULL stays NULL."""
    c = F.col(cents) if isinstance(cents, str) else cents
    return (c.cast(DecimalType(20, 0)) / F.lit(100)).cast(DecimalType(16, scale))


def money(value: Column | str) -> Column:
    """Cast a money expression to the mart money type ``decimal(38,2)``."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast(MONEY)


def zero_money() -> Column:
    """A money zero, for defaults."""
    return F.lit(0).cast(MONEY)

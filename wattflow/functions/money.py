"""Money and exact sums.

Amounts are doubles rounded to cents with halves to even, on the binary value
(the way a columnar engine rounds a double), so 1.005 becomes 1.0.  Sums of
amounts go through decimals so that partitioning and row order cannot change
them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(x) -> Column:
    """Round a double to cents, halves to even."""
    c = F.col(x) if isinstance(x, str) else x
    return F.rint(c * 100) / 100


def round_to(x, digits: int) -> Column:
    """Round a double to `digits` decimals, halves to even."""
    c = F.col(x) if isinstance(x, str) else x
    scale = float(10 ** digits)
    return F.rint(c * scale) / scale


def exact_sum(x, scale: int = 6) -> Column:
    """Order-independent sum of a double column, returned as a double."""
    c = F.col(x) if isinstance(x, str) else x
    return F.sum(c.cast(f"decimal(30,{scale})")).cast("double")

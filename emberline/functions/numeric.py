"""NULL-preserving rounding and clamping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, places: int) -> Column:
    """Round to ``places`` decimals, a decimal tie going to the even digit.

    The value is first rounded to 9 decimals at the scaled magnitude, which
    removes binary noise such as 2.675 being stored as 2.67499..., so the same
    decimal tie rounds the same way whatever the summation order was.
    """
    scale = float(10 ** places)
    return F.when(col.isNotNull(), F.rint(F.round(col * F.lit(scale), 9)) / F.lit(scale))


def clip(col: Column, lo: float, hi: float) -> Column:
    """Clamp to ``[lo, hi]``; NULL stays NULL."""
    return F.when(col.isNotNull(), F.least(F.greatest(col, F.lit(lo)), F.lit(hi)))


def positive_part(col: Column) -> Column:
    """``max(0, x)``; NULL stays NULL."""
    return F.when(col.isNotNull(), F.greatest(col, F.lit(0.0)))


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0 (a NULL comparison gives 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))

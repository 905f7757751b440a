"""Newest version of each row, one aggregation with map-side combine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Per key (NULL a value), the row with the greatest ``order``; exact repeats count once.

    When the newest version holds several different rows, the greatest by the
    remaining columns in table order (NULL lowest) is kept, so the choice is
    deterministic.
    """
    others = [order, *[c for c in df.columns if c not in keys and c != order]]
    # NULL is the smallest value of a struct's field, so the row is its own sort key and shuffled once.
    picked = df.groupBy(*keys).agg(F.max(F.struct(*others)).alias("_row"))
    return picked.select(*keys, "_row.*").select(*df.columns)

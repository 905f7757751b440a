"""Type-2 snapshots of the three analytics tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.features import snapshot_key
from emberline.operators.snapshot import empty_history, snapshot_merge


def daily_key() -> Column:
    """Snapshot key of the historical and latest-day tables: ``city-YYYY-MM-DD``."""
    return snapshot_key(F.col("city"), F.col("date"))


def forecast_key() -> Column:
    """Snapshot key of the forecast table: ``city-YYYY-MM-DD-<pollutant or UNKNOWN>``."""
    return snapshot_key(F.col("city"), F.col("date"), F.col("aqi_parameter"))


def replay(sources: list[tuple[DataFrame, _dt.datetime]], key: Column,
           history: DataFrame | None = None) -> DataFrame:
    """Merge each ``(source, run_ts)`` in turn into ``history`` (empty by default)."""
    first = sources[0][0]
    hist = history if history is not None else empty_history(first.sparkSession, first.schema)
    for source, run_ts in sources:
        hist = snapshot_merge(hist, source, key, run_ts)
    return hist

"""A rebuild reads landed feeds only, repeats itself exactly, and changes nothing if it fails."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from emberline.operators.store import TableSet
from emberline.plans import jobs, rebuild
from emberline.sources.tables import Tables

STORED = ("weather_days", "aqi_days", "fire_days", "fire_forecast_runs", "aqi_forecast_runs")


class Landed(Tables):
    def __getattr__(self, name):
        assert name not in STORED, f"{name} isn't a landed feed"
        return super().__getattr__(name)


def rows(df):
    value = lambda v: round(v, 5) if isinstance(v, float) else v
    return sorted((tuple(map(value, r)) for r in df.collect()), key=repr)


def test_rebuild_and_outlook(spark, data_root, monkeypatch):
    folder, as_of = os.path.join(data_root, "odd"), dt.date(2026, 7, 1)
    landed, tables = Landed(spark, folder), rebuild.rebuilt_tables(spark, folder)
    history = rows(rebuild.rebuild_history(tables, landed, as_of))
    raw = {name: rows(tables.read(name)) for name in (rebuild.WEATHER, rebuild.AQI, rebuild.FIRE)}
    # Before the first fetch of the increments, the raw table is the backfill.
    backfill = jobs.weather_backfill(spark, folder).where(F.col("date") < "2025-12-01")
    assert rows(tables.read(rebuild.WEATHER).where(F.col("date") < "2025-12-01").select(*backfill.columns)) == rows(backfill)

    with monkeypatch.context() as failing:
        failing.setattr(TableSet, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            rebuild.rebuild_history(tables, landed, as_of)
    outlook = rebuild.rebuild_outlook(tables, landed, as_of)
    assert {name: rows(tables.read(name)) for name in raw} == raw
    assert rows(tables.read(rebuild.HISTORY)) == history
    per_city = outlook.groupBy("city").agg(F.count("*"), F.min("date"), F.max("date")).collect()
    assert per_city and {tuple(r)[1:] for r in per_city} == {(365, dt.date(2026, 7, 2), dt.date(2027, 7, 1))}

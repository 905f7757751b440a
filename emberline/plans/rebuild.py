"""Rebuild the raw tables, the analytics history and the outlook from the landed feeds alone.

All tables of a rebuild belong to one set and are published together, so a run that
fails leaves the last good ones, and readers never join an old table with a new one.
Nothing stored is read: rebuilding twice gives the same rows.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.store import Change, TableSet, TableStore, month_of
from emberline.plans import forecast, ingest, models
from emberline.sources.tables import Tables

WEATHER, AQI, FIRE, HISTORY = "weather_days", "aqi_days", "fire_days", "historical_analytics"
FIRE_FORECAST, AQI_FORECAST, OUTLOOK = "fire_forecast", "aqi_forecast", "forecast_analytics"


def rebuilt_tables(spark: SparkSession, tables_dir: str) -> TableSet:
    """The set of tables rebuilt from one folder of landed feeds."""
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return TableSet(TableStore(spark), f"rebuilt.tables_{source}")


def stage_raw_tables(tables: TableSet, landed: Tables, as_of: _dt.date) -> dict[str, Change]:
    """Write the three raw tables: the backfill up to ``as_of``, then every landed increment on top."""
    weather = ingest.weather_increment(ingest.weather_backfill(landed.weather_payloads, landed.locations, as_of),
                                       landed.weather_payloads, landed.locations)
    aqi = ingest.append_aqi(ingest.aqi_backfill(landed.aqi_file_lines, landed.locations, as_of),
                            landed.aqi_observation_payloads)
    fire = ingest.fire_increment(ingest.fire_history_backfill(landed.fire_history_pages, landed.locations, as_of),
                                 landed.fire_current_pages)
    return {name: tables.stage(name, rows, month_of("date")) for name, rows in ((WEATHER, weather), (AQI, aqi), (FIRE, fire))}


def rebuild_history(tables: TableSet, landed: Tables, as_of: _dt.date) -> DataFrame:
    """Rebuild the raw tables and the historical analytics on them; returns the latter."""
    raw = stage_raw_tables(tables, landed, as_of)
    weather, aqi, fire = (tables.staged(raw[name]) for name in (WEATHER, AQI, FIRE))
    history = models.historical_analytics(models.historical_transform(weather, aqi, fire))
    tables.publish(*raw.values(), tables.stage(HISTORY, history, month_of("date")))
    return tables.read(HISTORY)


def rebuild_outlook(tables: TableSet, landed: Tables, as_of: _dt.date) -> DataFrame:
    """Rebuild the raw tables and both forecasts on them, fire first; returns the outlook by city and day.

    An empty forecast keeps the one before it.
    """
    raw = stage_raw_tables(tables, landed, as_of)
    weather, aqi, fire = (tables.staged(raw[name]) for name in (WEATHER, AQI, FIRE))
    changes = list(raw.values())

    def newest(name: str, rows: DataFrame) -> DataFrame:
        change = tables.stage(name, rows, F.lit("all"))
        if tables.staged(change).isEmpty() and tables.has(name):
            return tables.read(name)
        changes.append(change)
        return tables.staged(change)

    fires = newest(FIRE_FORECAST, forecast.fire_forecast(fire, as_of))
    air = newest(AQI_FORECAST, forecast.aqi_forecast_with_pollutant(aqi, weather, fires, as_of))
    outlook = models.forecast_analytics(models.forecast_transform(fires, air))
    tables.publish(*changes, tables.stage(OUTLOOK, outlook, F.lit("all")))
    return tables.read(OUTLOOK)

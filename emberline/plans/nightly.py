"""The nightly sequence: increments, forecasts, models, checks and snapshots.

Each step writes its table through the :class:`TableStore` before the next
step reads it, so every stage starts from stored data (a lost executor only
repeats the current step) and the lineage of later steps stays short.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.operators.quality import check_keys
from emberline.operators.snapshot import empty_history
from emberline.operators.store import TableStore
from emberline.plans import forecast as fc
from emberline.plans import models, nightly_ingest, snapshots

RAW_WEATHER = "raw.weather_days"
RAW_AQI = "raw.aqi_days"
RAW_FIRE = "raw.fire_days"
# Deliveries of refused weather batches.
REFUSED_WEATHER = "raw.refused_weather_deliveries"
CITY_STATUS = "analytics.city_status"
FIRE_FORECAST = "analytics.fire_forecast"
FIRE_ACTUAL_AND_FORECAST_VIEW = "fire_actual_and_forecast"
AQI_FORECAST = "analytics.aqi_forecast"
AQI_FORECAST_WITH_POLLUTANT = "analytics.aqi_forecast_with_pollutant"
HISTORICAL_ANALYTICS = "analytics.historical_analytics"
REALTIME_ANALYTICS = "analytics.realtime_analytics"
FORECAST_ANALYTICS = "analytics.forecast_analytics"
SNAPSHOT_HISTORICAL = "snapshot.historical_analytics"
SNAPSHOT_REALTIME = "snapshot.realtime_analytics"
SNAPSHOT_FORECAST = "snapshot.forecast_analytics"
SNAPSHOT_SITES = "snapshot.site_register"

REPORT_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("detail", T.StringType()),
])


@dataclass
class Report:
    """Steps of one run, returned as a small DataFrame."""

    steps: list

    def add(self, step: str, target: str, rows: int | None, passed: bool | None,
            detail: str = "") -> None:
        self.steps.append((step, target, rows, passed, detail))

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.steps, REPORT_SCHEMA)


def nightly_run_ts(as_of: _dt.date) -> _dt.datetime:
    """Time of the nightly model run for ``as_of``: 04:20."""
    return _dt.datetime(as_of.year, as_of.month, as_of.day, 4, 20)


def _count(df: DataFrame) -> int:
    return df.count()


def report_checks(report: Report, models_by_name: dict[str, DataFrame]) -> bool:
    """Add the NULL and uniqueness checks of each model's city and date; returns whether all pass."""
    passed = True
    for name, df in models_by_name.items():
        found = check_keys(df)
        repeated = found.pop("repeated")
        for column, nulls in found.items():
            report.add("not_null", f"{name}.{column}", nulls, nulls == 0)
        report.add("unique", f"{name}(city, date)", repeated, repeated == 0)
        passed &= not repeated and not any(found.values())
    return passed


def build_analytics(spark: SparkSession, store: TableStore, weather: DataFrame, aqi: DataFrame,
                    fire: DataFrame, fire_runs: DataFrame, aqi_runs: DataFrame,
                    as_of: _dt.date, run_ts: _dt.datetime, report: Report) -> bool:
    """Write the three analytics tables, run the checks, snapshot only when all pass.

    Returns whether the checks passed.
    """
    transform = models.historical_transform(weather, aqi, fire)
    hist = store.overwrite(HISTORICAL_ANALYTICS,
                           models.historical_analytics(transform).orderBy("city", "date"))
    report.add("write", HISTORICAL_ANALYTICS, _count(hist), None)
    realtime = store.overwrite(REALTIME_ANALYTICS,
                               models.realtime_analytics(weather, aqi, fire, as_of))
    report.add("write", REALTIME_ANALYTICS, _count(realtime), None)
    ftransform = models.forecast_transform(fire_runs, aqi_runs)
    fanalytics = store.overwrite(FORECAST_ANALYTICS, models.forecast_analytics(ftransform))
    report.add("write", FORECAST_ANALYTICS, _count(fanalytics), None)

    checked = {"historical_transform": transform, "historical_analytics": hist,
               "realtime_analytics": realtime, "forecast_transform": ftransform,
               "forecast_analytics": fanalytics}
    passed = report_checks(report, checked)
    if not passed:
        report.add("snapshot", "all", None, False, "skipped: a model check failed")
        return False
    for target, source, key in ((SNAPSHOT_HISTORICAL, hist, snapshots.daily_key()),
                                (SNAPSHOT_REALTIME, realtime, snapshots.daily_key()),
                                (SNAPSHOT_FORECAST, fanalytics, snapshots.forecast_key())):
        merged = store.merge_snapshot(target, source, key, run_ts,
                                      empty_history(spark, source.schema))
        report.add("snapshot", target, _count(merged), True)
    return True


def nightly(spark: SparkSession, store: TableStore, tables, as_of: _dt.date,
            run_ts: _dt.datetime | None = None) -> DataFrame:
    """One nightly run over the landed payloads and stored tables of ``tables``."""
    report = Report([])
    run_ts = run_ts or nightly_run_ts(as_of)

    # Increments: only fetches that no earlier run has applied, all three tables at once.
    own = nightly_ingest.nightly_tables(spark, tables.base_dir)
    nightly_ingest.apply_new_fetches(own, tables)
    weather, aqi, fire = nightly_ingest.raw_tables(own)
    for step, name, table in (("append", nightly_ingest.AQI, aqi), ("upsert", nightly_ingest.WEATHER, weather),
                              ("upsert", nightly_ingest.FIRE, fire)):
        report.add(step, name, _count(table), None)

    # Forecasts: fire first, then AQI from the newest fire forecast.
    fire_fc = store.overwrite(FIRE_FORECAST, fc.fire_forecast(fire, as_of), skip_empty=True,
                              sort_within=("city", "date"))
    fc.actual_and_forecast(fire, fire_fc).createOrReplaceTempView(FIRE_ACTUAL_AND_FORECAST_VIEW)
    report.add("forecast", FIRE_FORECAST, _count(fire_fc), None)
    fire_runs = tables.fire_forecast_runs.unionByName(fire_fc)
    newest_fire = fc.latest_fire_forecast(fire_runs)
    simple = store.overwrite(AQI_FORECAST, fc.aqi_forecast_simple(aqi, weather, newest_fire, as_of))
    report.add("forecast", AQI_FORECAST, _count(simple), None)
    guarded = store.overwrite(AQI_FORECAST_WITH_POLLUTANT, fc.aqi_forecast_with_pollutant(
        aqi, weather, newest_fire, as_of), skip_empty=True)
    report.add("forecast", AQI_FORECAST_WITH_POLLUTANT, _count(guarded), None)
    aqi_runs = tables.aqi_forecast_runs.unionByName(guarded)

    build_analytics(spark, store, weather, aqi, fire, fire_runs, aqi_runs, as_of, run_ts, report)
    return report.frame(spark)

"""The nightly sequence and its ingest: every stage's table is written, each fetch applied once."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from emberline import schemas
from emberline.operators.store import TableSet, TableStore
from emberline.plans import jobs, nightly

D, UTC = dt.date, dt.timezone.utc


def test_nightly_run_writes_each_stage(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    report = jobs.nightly_run(spark, folder)
    steps = {(r["step"], r["target"]): r for r in report.collect()}
    for step in (("append", "aqi_days"), ("upsert", "weather_days"), ("upsert", "fire_days"),
                 ("forecast", nightly.FIRE_FORECAST), ("forecast", nightly.AQI_FORECAST_WITH_POLLUTANT)):
        assert steps[step]["rows"] > 0
    assert ("snapshot", "all") in steps or ("snapshot", nightly.SNAPSHOT_HISTORICAL) in steps
    assert spark.table(nightly.FIRE_ACTUAL_AND_FORECAST_VIEW).count() > 0


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


class Landed:
    """Made-up tables of one city; fetches can be added to them."""

    base_dir = "made up"

    def __init__(self, spark):
        self.spark, self.aqi, self.weather, self.fire = spark, [], [], []

    def __getattr__(self, name):
        kept = {"aqi_observation_payloads": self.aqi, "weather_payloads": self.weather, "fire_current_pages": self.fire,
                "locations": [("Elmford", 1.0, 2.0)], "fire_days": [(D(2026, 6, 1), "Elmford", 9, 1.0, 1.0, 1.0, None, None, None)]}
        return self.spark.createDataFrame(kept.get(name, []), schemas.TABLES[name])

    def fetch(self, number, day, hour, warmth, fires, fetch_date=None, page=0, more=False):
        at, date = dt.datetime(2026, 6, day, hour, tzinfo=UTC), D(2026, 6, day)
        self.aqi.append((number, "Elmford", at, f'[{{"DateObserved": "{date} ", "ParameterName": "O3", "AQI": {number}}}]'))
        measures = {src: [warmth, warmth] for src, _ in schemas.WEATHER_MEASURES}
        self.weather.append((number, "Elmford", at, 0.0, 0.0, {"time": [str(date - dt.timedelta(1)), str(date)], **measures}))
        self.page(number, at, fetch_date or date, page, more, fires)

    def page(self, number, at, date, page, more, fires):
        when = int(dt.datetime.combine(date, dt.time(1), UTC).timestamp() * 1000)
        fire = {"attributes": {"attr_IncidentName": "x", "attr_CalculatedAcres": 1.0, "attr_FireDiscoveryDateTime": when}}
        self.fire.append((number, "Elmford", date, at, page, None, more, [fire] * fires))


@pytest.fixture
def made_up(spark):
    spark.sql("DROP TABLE IF EXISTS nightly.test_tables")
    return Landed(spark), TableSet(TableStore(spark), "nightly.test_tables")

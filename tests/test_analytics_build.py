"""The model build writes three tables, runs the checks and snapshots only when all pass.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from emberline import schemas
from emberline.operators.store import TableStore
from emberline.plans import models, nightly

D = dt.date


def _inputs(spark, days, repeat_weather=False):
    wcols = schemas.WEATHER_DAYS.fieldNames()
    weather, aqi, fire = [], [], []
    for city in ("A", "B"):
        for d in days:
            rec = {k: None for k in wcols}
            rec.update(latitude=1.0, longitude=2.0, date=d, city=city, temp_mean=20.0,
                       precipitation_sum=0.0, wind_speed_10m_max=5.0)
            weather.append(tuple(rec[k] for k in wcols))
            aqi.append((d, city, "S", "O3", 40.0, None, None, None, None))
            fire.append((d, city, 1, 10.0, 10.0, 10.0, "x", "y", "z"))
    if repeat_weather:
        weather.append(weather[0])
    runs = [(d + dt.timedelta(days=30), c, 1.0, 5.0, 5.0, 5.0, "x", "y", "z", True, 30, D(2024, 1, 1))
            for c in ("A", "B") for d in days]
    aqi_runs = [(d + dt.timedelta(days=30), c, 60.0, "O3", True, D(2024, 1, 1))
                for c in ("A", "B") for d in days]
    return (spark.createDataFrame(weather, schemas.WEATHER_DAYS),
            spark.createDataFrame(aqi, schemas.AQI_DAYS),
            spark.createDataFrame(fire, schemas.FIRE_DAYS),
            spark.createDataFrame(runs, schemas.FIRE_FORECAST),
            spark.createDataFrame(aqi_runs, schemas.AQI_FORECAST))


def _steps(report):
    return {(r["step"], r["target"]): r for r in report.collect()}


def test_snapshots_follow_passing_checks_and_close_removed_keys(spark):
    # Start from empty snapshot histories (dropping external tables keeps their files).
    for name in (nightly.SNAPSHOT_HISTORICAL, nightly.SNAPSHOT_REALTIME, nightly.SNAPSHOT_FORECAST):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    store = TableStore(spark)
    days = [D(2024, 1, 1), D(2024, 1, 2)]
    report = nightly.Report([])
    ok = nightly.build_analytics(spark, store, *_inputs(spark, days), D(2024, 1, 2),
                                 dt.datetime(2024, 1, 3, 4, 20), report)
    assert ok
    hist = store.history(nightly.SNAPSHOT_HISTORICAL)
    assert hist.where(F.col("valid_to").isNull()).count() == 4

    report = nightly.Report([])
    ok = nightly.build_analytics(spark, store, *_inputs(spark, days[1:]), D(2024, 1, 2),
                                 dt.datetime(2024, 1, 4, 4, 20), report)
    assert ok
    hist = store.history(nightly.SNAPSHOT_HISTORICAL)
    closed = hist.where(F.col("valid_to").isNotNull()).select("city", "date", "valid_to").collect()
    assert sorted((r["city"], r["date"], r["valid_to"]) for r in closed) == [
        ("A", D(2024, 1, 1), dt.datetime(2024, 1, 4, 4, 20)),
        ("B", D(2024, 1, 1), dt.datetime(2024, 1, 4, 4, 20))]


def test_failed_check_skips_snapshots(spark):
    store = TableStore(spark)
    report = nightly.Report([])
    ok = nightly.build_analytics(spark, store, *_inputs(spark, [D(2024, 2, 1)], repeat_weather=True),
                                 D(2024, 2, 1), dt.datetime(2024, 2, 2, 4, 20), report)
    steps = _steps(report.frame(spark))
    assert not ok
    assert steps[("unique", "historical_transform(city, date)")]["rows"] == 1
    assert steps[("snapshot", "all")]["passed"] is False


def test_columns_that_break_ties_are_shuffled_once(spark, capsys):
    weather, aqi, fire = _inputs(spark, [D(2024, 1, 1), D(2024, 1, 2)])[:3]
    capsys.readouterr()
    models.historical_analytics(models.historical_transform(weather, aqi, fire)).explain()
    sorts = [line for line in capsys.readouterr().out.splitlines() if "Window [" in line and "_c_aqi_parameter" in line]
    assert sorts and not any("apparent_temp_min" in line for line in sorts)

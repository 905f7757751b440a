"""Days with many readings or fires near many cities: their pairs are reduced where they are made."""

from __future__ import annotations

import datetime as dt

import pytest

from emberline import schemas
from emberline.operators import daily
from emberline.operators.daily import daily_fire_totals
from emberline.operators.latest import latest_version
from emberline.operators.spatial import radius_match
from emberline.plans import ingest

AS_OF = dt.date(2026, 7, 1)


def _stored(spark, path, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(str(path / name))
    return spark.read.schema(schemas.TABLES[name]).parquet(str(path / name))


def _readings(spark, path, locations):
    line = {"source_file": "landing/aqi/2026/20260601/daily_data_v2.dat", "latitude": "40.1", "longitude": "-110.0"}
    rows = [line | {"aqsid": "1", "site_name": None, "parameter_name": "O3", "aqi": "90"},
            line | {"aqsid": "2", "site_name": "Mill", "parameter_name": None, "aqi": "70"},
            line | {"aqsid": "3", "site_name": "Far", "parameter_name": "O3", "aqi": "99", "latitude": "50"}]
    names = schemas.TABLES["aqi_file_lines"].fieldNames()
    lines = _stored(spark, path, "aqi_file_lines", [tuple(r.get(c) for c in names) for r in rows])
    return ingest.aqi_backfill(lines, locations, AS_OF), {("A", "Mill", "O3", 90.0, "1"), ("B", "Mill", "O3", 90.0, "1")}


def _fires(spark, path, locations):
    fire = lambda i, acres: {"attributes": {"IRWINID": i, "INCIDENT": i, "GIS_ACRES": acres, "DATE_CUR": "20260601", "FIRE_YEAR_INT": 2026},
                             "extent": {"xmin": -110.0, "ymin": 40.0, "xmax": -109.9, "ymax": 40.1}}
    pages = _stored(spark, path, "fire_history_pages", [(1, dt.datetime(2026, 7, 1), False, [fire("x", 2.0), fire("y", 3.0)])])
    matched = ingest.matched_fire_features(pages, locations, AS_OF)
    return daily_fire_totals(matched, "irwin_id", "gis_acres", "incident", "agency", "source"), {("A", 2, 5.0, "x"), ("B", 2, 5.0, "x")}


@pytest.mark.parametrize("made, columns", [
    (_readings, ("city", "site_name", "parameter", "aqi", "aqsid")),
    (_fires, ("city", "incident_count", "total_acres", "most_common_incident"))])
def test_pairs_are_reduced_before_any_exchange(spark, tmp_path, capsys, made, columns):
    locations = _stored(spark, tmp_path, "locations", [("A", 40.0, -110.0), ("B", 40.2, -110.1), ("C", 10.0, 10.0)])
    result, expected = made(spark, tmp_path, locations)
    assert {tuple(r) for r in result.select(*columns).collect()} == expected
    capsys.readouterr()
    result.explain()
    plan = capsys.readouterr().out.splitlines()
    pairs = next(i for i, line in enumerate(plan) if "Join" in line and "_cy" in line)
    after = [line for line in reversed(plan[:pairs]) if "Exchange" in line or "Aggregate" in line]
    assert all("HashAggregate" in line for line in after[:2]), after[:2]


def test_readings_that_no_city_can_need_are_left_out_early(spark, tmp_path, monkeypatch):
    locations = _stored(spark, tmp_path, "locations", [("A", 40.0, -110.0), ("B", 40.2, -110.1)])
    day = dt.date(2026, 6, 1)
    at_one_spot = [("1", None, "O3", 90.0), ("1", None, "CO", 80.0), ("1", "Mill", "CO", 70.0), ("1", "Mill", "CO", 60.0)]
    readings = spark.createDataFrame([(day, *r, 40.1, -110.0) for r in at_one_spot],
                                     "date date, aqsid string, site_name string, parameter string, aqi double, latitude double, longitude double")
    met = []
    monkeypatch.setattr(daily, "radius_match", lambda points, *a, **k: met.append(points.count()) or radius_match(points, *a, **k))
    peaks = daily.city_peak_readings(readings, locations, 60.0)
    assert {tuple(r) for r in peaks.select("city", "site_name", "parameter", "aqi").collect()} == {
        ("A", "Mill", "O3", 90.0), ("B", "Mill", "O3", 90.0)}
    assert met == [2]


def test_newest_rows_are_shuffled_once(spark, capsys):
    rows = spark.createDataFrame([("A", 1, None, 5.0), ("A", 1, "x", None), ("A", 0, "z", 9.0), (None, None, None, 1.0)],
                                 "city string, run int, text string, measure double")
    newest = latest_version(rows, ["city"], "run")
    assert {tuple(r) for r in newest.collect()} == {("A", 1, "x", None), (None, None, None, 1.0)}
    capsys.readouterr()
    newest.explain()
    partial = next(line for line in capsys.readouterr().out.splitlines() if "partial_" in line)
    assert partial.count("measure#") == 1


def test_more_cities_mean_fewer_days_to_a_task(spark, tmp_path):
    locations = _stored(spark, tmp_path, "locations", [(f"City {i}", 40.0, -110.0) for i in range(3000)])
    pages = spark.createDataFrame([], schemas.TABLES["fire_history_pages"])
    matched = ingest.matched_fire_features(pages, locations, AS_OF, days=400)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert matched.select("*").rdd.getNumPartitions() >= 400
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")

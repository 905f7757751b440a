"""Hand-worked cases: thresholds, NULLs, ties, leap days and empty input.

All rows here are made up for the tests; expected values are worked by hand
from the definitions of each operator.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emberline import schemas
from emberline.functions import features as X
from emberline.functions.numeric import round_half_even
from emberline.functions.parsing import epoch_ms_to_date, fire_date_text, parse_number
from emberline.operators.daily import daily_fire_totals, daily_peak_reading, most_common
from emberline.operators.quality import check_unique
from emberline.operators.spatial import radius_match
from emberline.operators.store import upsert
from emberline.plans import forecast as fc
from emberline.plans import models

D = dt.date


def fire_days_df(spark, rows):
    """Fire days from (city, date, incident_count, total_acres) tuples; the rest NULL."""
    full = [(d, c, n, a, None, None, None, None, None) for c, d, n, a in rows]
    return spark.createDataFrame(full, schemas.FIRE_DAYS)


def test_seasonal_forecast_worked_example(spark):
    # Made-up history: (2024-01-05, 5), (2024-01-11, 13), (2025-01-05, 6), as_of 2025-01-10.
    fire = fire_days_df(spark, [("A", D(2024, 1, 5), 5, 5.0), ("A", D(2024, 1, 11), 13, 13.0),
                                ("A", D(2025, 1, 5), 6, 6.0)])
    out = fc.seasonal_forecast(fire, D(2025, 1, 10)).where(
        F.col("date").isin(D(2025, 1, 11), D(2025, 1, 12), D(2025, 2, 1), D(2026, 1, 5)))
    got = {r["date"]: (r["incident_count"], r["horizon_day"]) for r in out.collect()}
    assert got[D(2025, 1, 11)][0] == pytest.approx(16.136)
    assert got[D(2025, 1, 12)][0] == pytest.approx(10.26)
    assert got[D(2025, 2, 1)][0] == pytest.approx(9.6)
    assert got[D(2026, 1, 5)] == (pytest.approx(6.827), 360)


def test_forecast_has_365_non_negative_days_per_city(spark):
    # Made-up history for two cities, one with rows only after as_of.
    fire = fire_days_df(spark, [("A", D(2024, 3, 1), 2, 10.0), ("B", D(2026, 1, 1), 4, 1.0)])
    out = fc.fire_forecast(fire, D(2025, 1, 1))
    counts = {r["city"]: r["n"] for r in out.groupBy("city").agg(F.count("*").alias("n")).collect()}
    assert counts == {"A": 365, "B": 365}
    assert out.where(F.col("incident_count") < 0).count() == 0
    assert out.where((F.col("city") == "B") & (F.col("incident_count") != 0)).count() == 0


def test_empty_fire_history_gives_no_forecast(spark):
    assert fc.fire_forecast(fire_days_df(spark, []), D(2025, 1, 1)).count() == 0


@pytest.mark.parametrize("cur,prev,scale", [(9, 1, 1.5), (1, 9, 0.5), (1, 0, 1.15), (0, 0, 1.0)])
def test_yoy_scale_cases(spark, cur, prev, scale):
    # Made-up rows: one inside the recent window, one inside last year's window.
    rows = [("A", D(2025, 1, 5), cur, float(cur))]
    if prev:
        rows.append(("A", D(2024, 1, 5), prev, float(prev)))
    out = fc.yoy_scale(fire_days_df(spark, rows), D(2025, 1, 10)).first()
    assert out["scale_incident_count"] == pytest.approx(scale)


def test_categorical_forecast_month_rules(spark):
    # Made-up: March has only NULL names, April has no rows, May has 'x'.
    rows = [(D(2024, 3, 1), "A", 0, 0.0, None, None, None, None, None),
            (D(2024, 5, 1), "A", 1, 1.0, None, None, "x", None, None)]
    fire = spark.createDataFrame(rows, schemas.FIRE_DAYS)
    out = fc.categorical_forecast(fire, D(2025, 2, 27), days=70)
    by_month = {r["date"].month: r["most_common_incident"] for r in out.collect()}
    assert by_month[3] is None and by_month[4] == "x" and by_month[5] == "x"


def test_most_common_smallest_wins_tie(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "b", "a", None, None, None]], "v string")
    assert df.agg(most_common("v")).first()[0] == "a"


def aqi_history_inputs(spark, flat_precip=False):
    # Made-up history rows (city, aqi, parameter, wind, temp, precip).
    rows = [("A", 40.0, "OZONE", 10.0, 10.0, 0.0), ("A", 60.0, " PM2.5 ", 20.0, 20.0, 0.0),
            ("B", 100.0, "OZONE", 30.0, 30.0, 0.0 if flat_precip else 10.0)]
    day = D(2025, 1, 1)
    aqi = spark.createDataFrame(
        [(day if i else D(2025, 1, 2), c, None, p, a, None, None, None, None)
         for i, (c, a, p, *_ ) in enumerate(rows)], schemas.AQI_DAYS)
    aqi = spark.createDataFrame([(D(2025, 1, 1 + i), c, None, p, a, None, None, None, None)
                                 for i, (c, a, p, *_) in enumerate(rows)], schemas.AQI_DAYS)
    wcols = schemas.WEATHER_DAYS.fieldNames()
    weather_rows = []
    for i, (c, _, _, w, t, pr) in enumerate(rows):
        rec = {k: None for k in wcols}
        rec.update(latitude=0.0, longitude=0.0, date=D(2025, 1, 1 + i), city=c,
                   wind_speed_10m_max=w, temp_mean=t, precipitation_sum=pr)
        weather_rows.append(tuple(rec[k] for k in wcols))
    weather = spark.createDataFrame(weather_rows, schemas.WEATHER_DAYS)
    fire = spark.createDataFrame(
        [(D(2025, 2, 1), "A", 2.0, 100.0), (D(2025, 2, 1), "B", 100.0, 10000.0),
         (D(2025, 2, 1), "C", 1.0, 0.0)],
        "date date, city string, incident_count double, total_acres double")
    return aqi, weather, fire


def test_aqi_forecasts_worked_example(spark):
    aqi, weather, fire = aqi_history_inputs(spark)
    as_of = D(2025, 1, 10)
    simple = {r["city"]: r["aqi"] for r in fc.aqi_forecast_simple(aqi, weather, fire, as_of).collect()}
    guarded = {r["city"]: (r["aqi"], r["parameter"])
               for r in fc.aqi_forecast_with_pollutant(aqi, weather, fire, as_of).collect()}
    assert simple["A"] == pytest.approx(58.4) and simple["B"] == pytest.approx(820.0)
    assert simple["C"] is None
    assert guarded["A"] == (pytest.approx(58.4), "PM2.5")
    assert guarded["B"] == (pytest.approx(500.0), "OZONE")
    assert guarded["C"] == (pytest.approx(52.0), None)


def test_aqi_forecasts_flat_precipitation(spark):
    aqi, weather, fire = aqi_history_inputs(spark, flat_precip=True)
    as_of = D(2025, 1, 10)
    simple = {r["city"]: r["aqi"] for r in fc.aqi_forecast_simple(aqi, weather, fire, as_of).collect()}
    guarded = {r["city"]: r["aqi"]
               for r in fc.aqi_forecast_with_pollutant(aqi, weather, fire, as_of).collect()}
    assert simple["A"] == pytest.approx(56.0)
    assert guarded["A"] == pytest.approx(58.4)


def test_radius_match_two_cities(spark):
    locs = spark.createDataFrame([("LA", 34.0522, -118.2437), ("Fresno", 36.7378, -119.7871),
                                  ("Riverside", 33.9806, -117.3755)], schemas.LOCATIONS)
    pts = spark.createDataFrame([(34.0, -117.8)], "latitude double, longitude double")
    got = {r["city"]: r["distance_km"] for r in radius_match(pts, locs).collect()}
    assert set(got) == {"LA", "Riverside"}
    assert got["LA"] == pytest.approx(41.30, abs=0.01)
    assert got["Riverside"] == pytest.approx(39.20, abs=0.01)


def test_peak_reading_borrows_non_null_fields(spark):
    # Made-up readings: the peak has no site name, the next one has 'B'.
    df = spark.createDataFrame(
        [(D(2024, 1, 1), "X", None, "PM2.5", 90.0, 1.0, 1.0, 1.0, "1"),
         (D(2024, 1, 1), "X", "B", "PM2.5", 80.0, 1.0, 1.0, 1.0, "2")], schemas.AQI_DAYS)
    row = daily_peak_reading(df).first()
    assert row["aqi"] == 90.0 and row["site_name"] == "B" and row["aqsid"] == "1"


def test_fire_totals_null_id_and_acres(spark):
    df = spark.createDataFrame([(D(2024, 1, 1), "X", None, None, "i", "a", "s")],
                               "date date, city string, id string, acres double, inc string, "
                               "agency string, source string")
    row = daily_fire_totals(df, "id", "acres", "inc", "agency", "source").first()
    assert (row["incident_count"], row["total_acres"], row["avg_acres"], row["max_acres"]) == \
        (0, 0.0, None, None)


def test_parsing_cases(spark):
    df = spark.createDataFrame([("1704153599999", " 42", "20240115123000"), ("0", "N/A", "00000000"),
                                (None, "4x7", "20240115"), (None, "NaN", "2024-01-15"),
                                (None, "1d", None)], "ms string, num string, d string")
    rows = df.select(epoch_ms_to_date(F.col("ms").cast("long")).alias("day"),
                     parse_number(F.col("num")).alias("n"),
                     fire_date_text(F.col("d")).alias("fd")).collect()
    assert rows[0]["day"] == D(2024, 1, 1) and rows[1]["day"] is None
    assert [r["n"] for r in rows] == [42.0, None, None, None, None]
    assert [r["fd"] for r in rows] == [D(2024, 1, 15), None, D(2024, 1, 15), D(2024, 1, 15), None]


def test_scalar_feature_cases(spark):
    df = spark.createDataFrame(
        [(50.0, 30.0, 10.0, 1.0, 3, 60.0, 25.0), (50.01, 10.0, 0.0, 0.0, 0, 50.0, 20.0),
         (300.0, 20.0, None, 0.0, None, 60.0, 25.0), (None, None, None, None, None, None, None)],
        "aqi double, t double, w double, p double, n long, a double, m double")
    rows = df.select(
        X.aqi_label(F.col("aqi")).alias("label"),
        X.comfort_score(F.col("t"), F.col("w"), F.col("p")).alias("comfort"),
        X.wildfire_risk_score(F.col("n"), F.col("a"), F.col("m")).alias("risk"),
        X.wildfire_risk_score(F.col("n"), F.col("a"), F.col("m"), True).alias("risk0"),
        X.daily_impact_tier(F.col("n"), F.col("a")).alias("tier"),
        X.area_incident_impact_score(F.col("n"), F.col("a")).alias("score"),
        F.add_months(F.lit(D(2024, 2, 29)), -12).alias("year_ago"),
    ).collect()
    assert [r["label"] for r in rows] == ["Good", "Moderate", "Very Unhealthy", "Hazardous"]
    assert [r["comfort"] for r in rows[:3]] == [70.0, 85.0, None]
    assert [r["risk"] for r in rows[:3]] == [36, 0, None]
    assert rows[2]["risk0"] == 30
    assert rows[1]["tier"] == "Medium" and rows[1]["score"] == 5.0
    assert rows[0]["year_ago"] == D(2023, 2, 28)


def test_round_half_even_decimal_ties(spark):
    df = spark.createDataFrame([(2.675,), (2.665,), (None,), (-1.005,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [2.68, 2.66, None, -1.0]


def test_fan_out_reported_by_unique_check(spark):
    # Made-up: one weather day, two AQI rows with site 'S' and NULL.
    wcols = schemas.WEATHER_DAYS.fieldNames()
    rec = {k: None for k in wcols}
    rec.update(latitude=0.0, longitude=0.0, date=D(2024, 1, 1), city="X", temp_mean=20.0,
               precipitation_sum=0.0)
    weather = spark.createDataFrame([tuple(rec[k] for k in wcols)], schemas.WEATHER_DAYS)
    aqi = spark.createDataFrame([(D(2024, 1, 1), "X", "S", "O3", 10.0, None, None, None, None),
                                 (D(2024, 1, 1), "X", None, "O3", 20.0, None, None, None, None)],
                                schemas.AQI_DAYS)
    fire = spark.createDataFrame([], schemas.FIRE_DAYS)
    ht = models.historical_transform(weather, aqi, fire)
    assert ht.count() == 2
    dup = check_unique(ht, "historical_transform").collect()
    assert [(r["city"], r["row_count"]) for r in dup] == [("X", 2)]


def test_latest_day_is_global(spark):
    wcols = schemas.WEATHER_DAYS.fieldNames()
    rows = []
    for city, last in (("A", 10), ("B", 9)):
        for day in range(8, last + 1):
            rec = {k: None for k in wcols}
            rec.update(latitude=0.0, longitude=0.0, date=D(2024, 1, day), city=city,
                       temp_mean=20.0, precipitation_sum=0.0)
            rows.append(tuple(rec[k] for k in wcols))
    weather = spark.createDataFrame(rows, schemas.WEATHER_DAYS)
    empty_aqi = spark.createDataFrame([], schemas.AQI_DAYS)
    empty_fire = spark.createDataFrame([], schemas.FIRE_DAYS)
    out = models.realtime_analytics(weather, empty_aqi, empty_fire, D(2024, 1, 10)).collect()
    assert [(r["city"], r["date"]) for r in out] == [("A", D(2024, 1, 10))]


def test_upsert_takes_batch_nulls_and_is_idempotent(spark):
    target = spark.createDataFrame([("k1", 5.0), ("k2", 1.0)], "k string, v double")
    batch = spark.createDataFrame([("k1", None), ("k3", 2.0)], "k string, v double")
    once = upsert(target, batch, ["k"])
    twice = upsert(once, batch, ["k"])
    expected = {("k1", None), ("k2", 1.0), ("k3", 2.0)}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in twice.collect()} == expected


def test_ragged_weather_payload(spark):
    # Made-up payloads: a short array, a NULL array, a NULL daily, an unknown city.
    import datetime as _dt
    measures = [src for src, _ in schemas.WEATHER_MEASURES]
    def daily(time, **arrays):
        return {"time": time, **{m: arrays.get(m) for m in measures}}
    ts = _dt.datetime(2024, 1, 2, 3, 0)
    rows = [
        (1, "A", ts, 0.0, 0.0, daily(["2024-01-01", "2024-01-02", "bad"],
                                     temperature_2m_max=[10.0, 11.0], weather_code=[61.7, 3.0, 2.0])),
        (2, "A", ts, 0.0, 0.0, None),
        (3, "Z", ts, 0.0, 0.0, daily(["2024-01-01"], temperature_2m_max=[1.0])),
    ]
    payloads = spark.createDataFrame(rows, schemas.WEATHER_PAYLOADS)
    locs = spark.createDataFrame([("A", 5.0, 6.0)], schemas.LOCATIONS)
    from emberline.sources.payloads import read_weather_payloads
    out = sorted(read_weather_payloads(payloads, locs).collect(), key=lambda r: r["date"])
    assert [(r["fetch_id"], r["date"], r["latitude"], r["temp_max"], r["temp_mean"], r["weather_code"])
            for r in out] == [(1, D(2024, 1, 1), 5.0, 10.0, None, "61"),
                              (1, D(2024, 1, 2), 5.0, 11.0, None, "3")]


def test_rounding_just_below_a_tie_and_at_one(spark):
    from emberline.functions.numeric import round_half_even
    rows = spark.createDataFrame([(0.1234999999,), (0.1235,), (0.1225,), (2.6745,)], "v double")
    assert [r[0] for r in rows.select(round_half_even(F.col("v"), 3)).collect()] == [0.123, 0.124, 0.122, 2.674]


def test_most_common_values_of_whole_groups(spark):
    from emberline.operators.daily import most_common_values
    # Made-up rows: a tie goes to the smaller value, NULLs don't count, a group of NULLs has none.
    rows = spark.createDataFrame([("A", "x", "q"), ("A", "b", None), ("A", "b", None), ("A", "x", None),
                                  ("B", None, "r"), (None, "z", None)], "city string, u string, v string")
    got = {tuple(r) for r in most_common_values(rows, ["city"], {"top_u": "u", "top_v": "v"}).collect()}
    assert got == {("A", "b", "q"), ("B", None, "r"), (None, "z", None)}


def test_unhealthy_air_episodes_end_at_gaps_and_sum_their_fires(spark):
    from emberline.plans.models import unhealthy_air_episodes
    # Made-up days: 1-2 May high, 3 May at the limit, 4 May high, 5 May unread, 6 May high.
    day = lambda n: dt.date(2024, 5, n)
    aqi = spark.createDataFrame(
        [("A", day(1), 120.0), ("A", day(1), 80.0), ("A", day(2), 120.0), ("A", day(3), 100.0), ("A", day(4), 101.0),
         ("A", day(5), None), ("A", day(5), float("nan")), ("A", day(6), 150.0), ("A", None, 400.0), ("B", day(2), 50.0)],
        "city string, date date, aqi double")
    fire = spark.createDataFrame([("A", day(1), 2, 5.0), ("A", day(2), None, 1.0), ("A", day(2), 1, None),
                                  ("A", day(3), 9, 9.0)],
                                 "city string, date date, incident_count long, total_acres double")
    got = {tuple(r) for r in unhealthy_air_episodes(aqi, fire).collect()}
    assert got == {("A", day(1), day(2), 2, 120.0, day(1), 120.0, 3, 6.0),
                   ("A", day(4), day(4), 1, 101.0, day(4), 101.0, 0, 0.0),
                   ("A", day(6), day(6), 1, 150.0, day(6), 150.0, 0, 0.0)}

"""Properties: grid joins equal brute force, results do not depend on partitioning,
calendars are complete, and plans stay inside the JVM.

Points and extents are generated for the tests, including awkward places
(poles, the antimeridian, exact box edges, huge and NULL extents).
"""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline import schemas
from emberline.operators.daily import fill_calendar
from emberline.functions.features import haversine_km
from emberline.operators.spatial import box_match, city_box_cells, extent_cells, radius_match
from emberline.plans import forecast as fc
from emberline.plans import models


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def radius_match_brute_force(points: DataFrame, locations: DataFrame,
                             km: float, lat: str = "latitude",
                             lon: str = "longitude") -> DataFrame:
    """Compare each point with every city."""
    locs = locations.select("city", F.col("lat").alias("_clat"), F.col("lon").alias("_clon"))
    dist = haversine_km(F.col(lat), F.col(lon), F.col("_clat"), F.col("_clon"))
    return (points.join(locs, dist <= km, "inner").withColumn("distance_km", dist)
            .drop("_clat", "_clon"))


def box_match_brute_force(features: DataFrame, locations: DataFrame,
                          degrees: float = 1.0) -> DataFrame:
    """Compare each feature with every city."""
    locs = locations.select("city", F.col("lat").alias("_clat"), F.col("lon").alias("_clon"))
    touches = ((F.col("ymin") <= F.col("_clat") + degrees)
               & (F.col("ymax") >= F.col("_clat") - degrees)
               & (F.col("xmin") <= F.col("_clon") + degrees)
               & (F.col("xmax") >= F.col("_clon") - degrees))
    return features.join(locs, touches, "inner").drop("_clat", "_clon")


def test_radius_grid_equals_brute_force(spark):
    rnd = random.Random(7)
    cities = [("north", 89.9, 10.0), ("dateline", 10.0, 179.9), ("west", -20.0, -179.95),
              ("plain", 34.0, -118.0), ("south", -89.8, -45.0)]
    locs = spark.createDataFrame(cities, schemas.LOCATIONS)
    pts = []
    for i in range(3000):
        c = cities[i % len(cities)]
        pts.append((i, max(-90.0, min(90.0, c[1] + rnd.uniform(-1.2, 1.2))),
                    ((c[2] + rnd.uniform(-3, 3) + 180) % 360) - 180))
    pts += [(10001, 95.0, 10.0), (10002, 10.0, 540.0), (10005, 90.2, 190.0), (10006, 34.1, 242.0),
            (10007, 146.0, 62.0), (10003, -90.0, 0.0), (10004, 90.0, 180.0)]
    points = spark.createDataFrame(pts, "id long, latitude double, longitude double")
    cols = ["id", "city", "distance_km"]
    got = _rows(radius_match(points, locs, km=60.0), cols)
    want = _rows(radius_match_brute_force(points, locs, km=60.0), cols)
    assert got == want and len(got) > 100


def test_box_grid_equals_brute_force(spark):
    rnd = random.Random(11)
    locs = spark.createDataFrame([("a", 36.2, -119.3), ("b", 36.62, -119.05), ("c", -10.0, 0.0)],
                                 schemas.LOCATIONS)
    feats = []
    for i in range(3000):
        x, y = rnd.uniform(-122, -116), rnd.uniform(33, 39)
        w, h = rnd.choice([0.0, 0.01, 0.5, 1.0, 3.0]), rnd.choice([0.0, 0.2, 1.0, 2.5])
        feats.append((i, x, y, x + w, y + h))
    # Exact edges, a huge extent and a NULL extent.
    feats += [(9001, -118.3, 37.2, -118.3, 37.2), (9002, -500.0, -80.0, 500.0, 80.0),
              (9003, None, None, None, None), (9005, -1000.0, 36.0, 1.0, 37.0),
              (9006, 900.0, 36.0, 1000.0, 37.0), (9007, -126.0, 30.0, -118.0, 38.0), (9004, 1.0, -9.0, 1.0, -9.0)]
    features = spark.createDataFrame(feats, "id long, xmin double, ymin double, xmax double, ymax double")
    got = _rows(box_match(features, locs), ["id", "city"])
    want = _rows(box_match_brute_force(features, locs), ["id", "city"])
    assert got == want and len(got) > 100


def test_fill_calendar_gives_every_city_day(spark):
    daily = spark.createDataFrame([("a", dt.date(2024, 1, 2), 3, 5.0)],
                                  "city string, date date, incident_count long, total_acres double")
    cities = spark.createDataFrame([("a",), ("b",)], "city string")
    out = fill_calendar(daily, cities, dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    assert out.count() == 62
    assert out.where("incident_count IS NULL OR total_acres IS NULL").count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from emberline.sources.tables import Tables
    t = Tables(spark, f"{data_root}/odd")
    one = fc.seasonal_forecast(t.fire_days.coalesce(1), dt.date(2026, 7, 1))
    many = fc.seasonal_forecast(t.fire_days.repartition(13), dt.date(2026, 7, 1))
    assert _rows(one, one.columns) == _rows(many, many.columns)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_and_partitioned_windows(spark, data_root):
    from emberline.sources.tables import Tables
    t = Tables(spark, f"{data_root}/odd")
    frames = [models.historical_analytics(models.historical_transform(
        t.weather_days, t.aqi_days, t.fire_days)),
        fc.fire_forecast(t.fire_days, dt.date(2026, 7, 1)),
        models.forecast_analytics(models.forecast_transform(t.fire_forecast_runs,
                                                            t.aqi_forecast_runs))]
    for df in frames:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        windows = [line for line in plan.splitlines() if "Window [" in line]
        for line in windows:
            # A Window node prints its functions, then its partition keys: [] means none.
            assert not re.search(r"\)\], \[\], \[", line), line


def test_filters_reach_the_parquet_scan(spark, data_root):
    from emberline.sources.tables import Tables
    t = Tables(spark, f"{data_root}/odd")
    df = fc.aqi_history(t.aqi_days, t.weather_days, dt.date(2026, 7, 1))
    plan = _plan(df)
    assert "GreaterThanOrEqual(date,2021-07-01)" in plan
    assert "ReadSchema: struct<date:date,city:string,parameter:string,aqi:double>" in plan


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    from emberline.plans import ingest
    from emberline.plans.snapshots import daily_key, replay
    from emberline.sources.tables import Tables
    t = Tables(spark, f"{data_root}/odd")

    def results():
        weather = ingest.weather_increment_batch(t.weather_payloads, t.locations).drop("fetched_at")
        fire = ingest.fire_increment_rows(t.fire_current_pages)
        dates = t.fire_history_pages.selectExpr("inline(features)").selectExpr("attributes.DATE_CUR AS d")
        from emberline.functions.parsing import fire_date_text
        parsed = dates.select(fire_date_text(F.col("d")).alias("p"))
        src = spark.createDataFrame([("A", dt.date(2024, 1, 1))], "city string, date date")
        snap = replay([(src, dt.datetime(2024, 1, 2, 4, 20)),
                       (src.limit(0), dt.datetime(2024, 1, 3, 4, 20))], daily_key())
        return [_rows(df, df.columns) for df in (weather, fire, parsed, snap)]

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = results()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        local = results()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local


def test_small_fires_meet_few_cities_out_of_reach(spark):
    """Cities and fires all over 10 by 10 degrees: most that share a cell also match."""
    at = lambda i, n: (30.0 + 10.0 * (i // n) / n, -110.0 + 10.0 * (i % n) / n)
    cities = spark.createDataFrame([(str(i), *at(i, 20)) for i in range(400)], "city string, lat double, lon double")
    fires = spark.createDataFrame([(i, x, y, x + 0.02, y + 0.02) for i in range(225) for y, x in [at(i, 15)]],
                                  "id int, xmin double, ymin double, xmax double, ymax double")
    compared = extent_cells(fires, 1.0).join(city_box_cells(cities, 1.0), ["_level", "_cy", "_cx"]).count()
    assert compared < 2 * box_match(fires, cities, 1.0).count()

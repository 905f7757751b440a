"""Nightly weather batches judged as a whole, and weights fitted per city. Rows are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from emberline import schemas
from emberline.plans import calibration, ingest
from emberline.plans.weather_quarantine import split_deliveries, weather_batches

UTC = dt.timezone.utc


def delivery(number, day, hour, days, warmth=1.0, city="Elmford"):
    values = {src: [warmth] * len(days) for src, _ in schemas.WEATHER_MEASURES}
    daily = {"time": [f"2026-06-{d:02d}" for d in days], **values}
    return number, city, dt.datetime(2026, 6, day, hour, tzinfo=UTC), 0.0, 0.0, daily if days else None


def test_a_batch_that_repeats_a_day_is_refused_whole(spark):
    rows = [
        delivery(1, 2, 4, [1, 2]), delivery(1, 2, 4, [1, 2]),              # landed twice, unchanged
        delivery(2, 3, 4, [2, 3, 3]),                                      # the day itself twice
        delivery(3, 4, 4, [4, 4]), delivery(4, 4, 5, [3, 4]),              # set right by a newer one
        delivery(5, 5, 4, [4, 5], 1.0), delivery(5, 5, 4, [4, 5], 2.0),    # equally new, different
        delivery(6, 6, 4, [1, 1, 6]),                                      # an older day twice
        delivery(7, 7, 4, []),
        delivery(8, 2, 4, [2, 2], city="Nowhere"),
    ]
    table = spark.createDataFrame(rows, schemas.WEATHER_PAYLOADS).distinct()
    places = spark.createDataFrame([("Elmford", 1.0, 2.0)], schemas.LOCATIONS)
    batches = weather_batches(table, places)
    got = {r["batch_date"].day: tuple(r)[2:] for r in batches.collect()}
    assert got == {2: (1, 2, 0, True), 3: (1, 2, 1, False), 4: (2, 2, 0, True), 5: (2, 2, 2, False),
                   6: (1, 1, 0, True), 7: (1, 0, 0, True)}
    accepted, refused = split_deliveries(table, batches)
    assert sorted(r["fetch_id"] for r in refused.collect()) == [2, 5, 5]
    stored = ingest.weather_increment(spark.createDataFrame([], schemas.WEATHER_DAYS), accepted, places)
    assert sorted(r["date"].day for r in stored.collect()) == [1, 2, 3, 4, 6]


@pytest.mark.parametrize("days", [3, 400])
def test_weights_equal_a_direct_solver(spark, days):
    rng = np.random.default_rng(days)
    x, y = rng.integers(0, 9, days).astype(float), rng.random(days) * 5000
    x[:3] = 0, 1, 4
    z = 40 + 3 * x - 0.01 * y + rng.normal(0, 9, days)
    rows = [("fits", *map(float, r)) for r in zip(z, x, y)]
    rows += [("constant", float(a), 2.0, float(b)) for a, b in zip(z, y)]
    rows += [("proportional", float(a), float(b), 0.1 * float(b)) for a, b in zip(z, x)]
    rows += [("short", float(a), float(b), float(c)) for a, b, c in zip(z[:2], x, y)]
    table = spark.createDataFrame(rows, "city string, aqi double, incident_count double, total_acres double").repartition(5)
    got = {r["city"]: r for r in calibration.fire_aqi_calibration(table).collect()}
    design = np.column_stack([np.ones(days), x, y])
    weights = np.linalg.lstsq(design, z, rcond=None)[0]
    fits = got["fits"]
    assert np.allclose([fits["base_aqi"], fits["aqi_per_incident"], fits["aqi_per_acre"]], weights)
    assert np.isclose(fits["fitted_mae"], np.abs(z - design @ weights).mean(), atol=1e-9)
    assert np.isclose(fits["fixed_mae"], np.abs(z - z.mean() - 2 * x - 0.02 * y).mean())
    for city in ("constant", "proportional", "short"):
        assert [got[city][c] for c in ("base_aqi", "aqi_per_incident", "aqi_per_acre", "fitted_mae")] == [None] * 4
        assert got[city]["fixed_mae"] is not None

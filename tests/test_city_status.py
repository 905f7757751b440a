"""Current conditions are the same for any order and number of batches, and after a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from emberline import schemas
from emberline.plans import ingest
from emberline.sources.payloads import peak_observations
from emberline.sources.tables import Tables
from emberline.streaming import city_status
from emberline.streaming.increments import landed_stream


def expected(t):
    """The status by the batch increments, worked out row by row."""
    status = {r["city"]: [None] * 11 for r in t.locations.collect()}
    newest = {}

    def keep(city, feed, order, values):
        if city in status and order > newest.get((city, feed), ((), None))[0]:
            newest[city, feed] = order, values

    for r in peak_observations(t.aqi_observation_payloads).collect():
        keep(r["city"], 0, (r["fetched_at"], r["fetch_id"]), [r["aqi"], r["parameter"], r["fetched_at"]])
    for r in ingest.weather_increment_batch(t.weather_payloads, t.locations).collect():
        keep(r["city"], 3, (r["date"],), [r["date"], *[r[c] for c in city_status.WEATHER]])
    for r in ingest.fire_increment_rows(t.fire_current_pages).collect():
        keep(r["city"], 8, (r["date"],), [r["date"], r["incident_count"], r["total_acres"]])
    for (city, at), (_, values) in newest.items():
        status[city][at:at + len(values)] = values
    return sorted(((city, *values) for city, values in status.items()), key=repr)


def test_status_for_any_batches_and_a_restart(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    want = expected(t)
    for order in (1, -1):
        landing, checkpoint, table = (tempfile.mkdtemp(prefix="status-") for _ in range(2)), tempfile.mkdtemp(), f"analytics.test_status_{order % 3}"
        folder, staged = landing
        files = []
        for name in city_status.FEEDS:
            rows = getattr(t, name)
            # The pages of a fire fetch land in different files.
            bucket = F.pmod(F.col("fetch_id") + (F.col("page_no") if "page_no" in rows.columns else 0), F.lit(3))
            os.mkdir(os.path.join(folder, name))
            for b in range(3):
                part = os.path.join(staged, f"{name}-{b}")
                rows.where(bucket == b).coalesce(1).write.parquet(part)
                files += [(b * order, name, os.path.join(part, f)) for f in os.listdir(part) if f.endswith(".parquet")]
        for run in sorted({b for b, _, _ in files}):
            for b, name, path in files:
                if b == run:
                    os.link(path, os.path.join(folder, name, f"{b}.parquet"))
            feeds = {name: landed_stream(spark, os.path.join(folder, name), schemas.TABLES[name], max_files_per_trigger=1)
                     for name in city_status.FEEDS}
            got = city_status.run_city_status(spark, feeds, t.locations, checkpoint, table)
            # The table can be read between runs, with a row for every city.
            assert got.count() == len(want)
        assert sorted((tuple(r) for r in got.collect()), key=repr) == want

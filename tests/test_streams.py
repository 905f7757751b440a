"""Streams equal their batch increments, whatever the batches and after a restart.

Payloads of the odd tables are landed as several files, one per micro-batch;
the stream runs over the first files, stops, and resumes from its checkpoint
when the rest have landed. Fire pages of one fetch land in different files.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from emberline import schemas
from emberline.plans import ingest
from emberline.sources.tables import Tables
from emberline.streaming import increments as streams


def _land(df, folder, bucket_col, buckets):
    """Write one Parquet file per bucket into ``folder`` (the landing area)."""
    paths = []
    for b in range(buckets):
        path = os.path.join(folder, f"part-{b:03d}")
        df.where(F.col(bucket_col) == b).drop(bucket_col).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _run_in_two_stops(spark, schema, chunks, run):
    landing = tempfile.mkdtemp(prefix="landing-")
    checkpoint = tempfile.mkdtemp(prefix="stream-")
    half = len(chunks) // 2
    for group in (chunks[:half], chunks[half:]):
        for part in group:
            for name in os.listdir(part):
                if name.endswith(".parquet"):
                    os.link(os.path.join(part, name),
                            os.path.join(landing, os.path.basename(part) + ".parquet"))
        source = streams.landed_stream(spark, landing, schema, max_files_per_trigger=1)
        result = run(source, checkpoint)
    return result


def test_weather_stream_equals_batch(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    staged = tempfile.mkdtemp(prefix="staged-")
    chunks = _land(t.weather_payloads.withColumn("_b", F.col("fetch_id") % 5), staged, "_b", 5)
    result = _run_in_two_stops(
        spark, schemas.WEATHER_PAYLOADS, chunks,
        lambda src, ck: streams.run_weather_stream(spark, src, t.weather_days, t.locations, ck))
    expected = ingest.weather_increment(t.weather_days, t.weather_payloads, t.locations)
    assert _multiset(result) == _multiset(expected)


def test_fire_stream_equals_batch_with_split_fetches(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    staged = tempfile.mkdtemp(prefix="staged-")
    # Later pages of a fetch land one file after its first page.
    bucket = (F.col("fetch_id") % 4) + F.col("page_no")
    chunks = _land(t.fire_current_pages.withColumn("_b", bucket), staged, "_b", 5)
    result = _run_in_two_stops(
        spark, schemas.FIRE_CURRENT_PAGES, chunks,
        lambda src, ck: streams.run_fire_stream(spark, src, t.fire_days, ck))
    expected = ingest.fire_increment(t.fire_days, t.fire_current_pages)
    assert _multiset(result) == _multiset(expected)


def test_aqi_stream_appends_each_fetch_once(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    staged = tempfile.mkdtemp(prefix="staged-")
    chunks = _land(t.aqi_observation_payloads.withColumn("_b", F.col("fetch_id") % 4),
                   staged, "_b", 4)
    result = _run_in_two_stops(
        spark, schemas.AQI_OBSERVATION_PAYLOADS, chunks,
        lambda src, ck: streams.run_aqi_stream(spark, src, t.aqi_days, ck))
    expected = ingest.append_aqi(t.aqi_days, t.aqi_observation_payloads)
    assert _multiset(result) == _multiset(expected)


def test_aqi_stream_ignores_a_relanded_fetch(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    staged = tempfile.mkdtemp(prefix="staged-")
    chunks = _land(t.aqi_observation_payloads.withColumn("_b", F.col("fetch_id") % 3),
                   staged, "_b", 3)
    # The first file lands again under another name in a later batch.
    chunks.append(chunks[0])
    landing = tempfile.mkdtemp(prefix="landing-")
    checkpoint = tempfile.mkdtemp(prefix="stream-")
    for i, part in enumerate(chunks):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(landing, f"file-{i:03d}.parquet"))
    source = streams.landed_stream(spark, landing, schemas.AQI_OBSERVATION_PAYLOADS,
                                   max_files_per_trigger=1)
    result = streams.run_aqi_stream(spark, source, t.aqi_days, checkpoint)
    expected = ingest.append_aqi(t.aqi_days, t.aqi_observation_payloads)
    assert _multiset(result) == _multiset(expected)

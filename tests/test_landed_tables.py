"""Landed tables in both layouts, unusual bodies and empty results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from emberline import schemas
from emberline.functions.parsing import epoch_ms_to_date
from emberline.operators.store import TableStore
from emberline.plans import jobs
from emberline.sources.payloads import read_aqi_observations


@pytest.mark.parametrize("name", ["aqi_increment", "weather_increment", "fire_increment"])
def test_streams_read_tables_of_part_files(spark, data_root, name):
    source = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="tables-")
    for table in schemas.TABLES:
        path = os.path.join(source, f"{table}.parquet")
        if os.path.exists(path):
            spark.read.parquet(path).repartition(3).write.parquet(os.path.join(folder, f"{table}.parquet"))
    rows = lambda df: sorted(map(repr, df.collect()))
    expected = rows(getattr(jobs, name)(spark, source))
    assert rows(getattr(jobs, f"{name}_stream")(spark, folder)) == expected
    # Going on from the same checkpoint finds nothing new.
    assert rows(getattr(jobs, f"{name}_stream")(spark, folder)) == expected


def test_only_whole_json_arrays_hold_observations(spark):
    # Bodies made up for this test.
    bodies = ['[{"AQI": 5}]', '{"AQI": 5}', '[{"AQI": 5}] junk', "[]", None, '[{"AQI": 5']
    rows = [(i, "a", b) for i, b in enumerate(bodies)]
    found = read_aqi_observations(spark.createDataFrame(rows, "fetch_id long, city string, body string"))
    assert [r["fetch_id"] for r in found.collect()] == [0]


def test_smallest_long_is_no_date(spark):
    df = spark.createDataFrame([(-2**63,), (86_400_000,)], "ms long").select(epoch_ms_to_date(F.col("ms")).alias("d"))
    assert [str(r["d"]) for r in df.collect()] == ["None", "1970-01-02"]


def test_empty_result_is_returned_and_keeps_the_old_table(spark):
    store = TableStore(spark)
    store.overwrite("analytics.kept", spark.range(3))
    assert store.overwrite("analytics.kept", spark.range(0), skip_empty=True).count() == 0
    assert store.read("analytics.kept").count() == 3

"""Landed JSON responses, made up for these tests: whole ones are read, others set aside."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from emberline.functions.parsing import is_one_json_value
from emberline.sources.payloads import read_aqi_observations

D = dt.date
FETCH = "city=Elm Ford%2F+é/fetched_at=2026-06-30 04%3A00%3A00"
AQI = '[{"DateObserved": "2026-06-30 ", "ParameterName": "O3", "AQI": 41},\n {"DateObserved": "2026-06-29 ", "AQI": 7}]'
RESPONSES = {
    f"aqi/fetch_id=1/{FETCH}": AQI,
    f"aqi/fetch_id=2/{FETCH}": "[]",
    f"aqi/fetch_id=3/{FETCH}": "",
    f"aqi/fetch_id=4/{FETCH}": AQI[:60],
    f"aqi/fetch_id=5/{FETCH}": AQI + " []",
    f"aqi/fetch_id=6/{FETCH}": '{"DateObserved": "2026-06-30", "AQI": 41}',
    f"weather/fetch_id=7/{FETCH}": '{"latitude": 1.5, "longitude": 2.5, "daily": {"time": ["2026-06-29", "soon", "2026-06-30"], '
                                   '"precipitation_sum": [0.5, 9.0]}}',
    f"weather/fetch_id=8/{FETCH}": '{"latitude": 1.5, "longitude": 2.5}',
    "fire_history/page_id=9/fetched_at=2026-06-30 04%3A00%3A00":
        '{"features": [{"attributes": {"DATE_CUR": "20250102", "GIS_ACRES": 3.5}}, {"attributes": {"DATE_CUR": "00000000"}}]}',
    f"fire_current/fetch_id=10/{FETCH}/fetch_date=2026-06-30/page_no=0": '{"error": {"message": "try later"}}',
    f"fire_current/fetch_id=11/{FETCH}/fetch_date=2026-06-30/page_no=0":
        '{"exceededTransferLimit": false, "features": [{"attributes": {"attr_FireDiscoveryDateTime": 1782691199999}}]}',
}


def test_one_json_value(spark):
    whole = ['[{"a": 1}]', ' {"a": [1, "]"]} \n', "null", "[]"]
    broken = ["", "[1", "[1] []", "[1] error ]", "[1]] [[2]", "[1],", "[1],[2]", "['a']", "[NaN]", "[1,]", None]
    texts = spark.createDataFrame([(t,) for t in whole + broken], "text string")
    got = {r[0]: r[1] for r in texts.select("text", is_one_json_value(F.col("text"))).collect()}
    assert got == {**dict.fromkeys(whole, True), **dict.fromkeys(broken, False)}

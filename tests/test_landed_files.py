"""Reading landed daily AQI files: pipe-delimited text, one folder per day.

The landed lines are copied from the odd tables; the empty and the corrupt
files are made up for the test.
"""

from __future__ import annotations

import gzip
import os
import tempfile

from pyspark.sql import functions as F

from emberline import schemas
from emberline.sources.payloads import aqi_lines_from_files, read_aqi_daily_files
from emberline.sources.tables import Tables, concat_batches


def test_landed_files_round_trip(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    lines = t.aqi_file_lines.where(F.col("source_file").like("%/2024/202401%")).collect()
    root = tempfile.mkdtemp(prefix="landing-")
    by_file = {}
    for r in lines:
        by_file.setdefault(r["source_file"], []).append(r)
    for rel, rows in by_file.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            for r in rows:
                fh.write("|".join("" if r[c] is None else r[c] for c in schemas.AQI_FILE_FIELDS) + "\n")
    # An empty day and a corrupt compressed file are skipped.
    empty = os.path.join(root, "landing/aqi/2030/20300101/daily_data_v2.dat")
    os.makedirs(os.path.dirname(empty), exist_ok=True)
    open(empty, "w").close()
    corrupt = os.path.join(root, "landing/aqi/2030/20300102/daily_data_v2.dat.gz")
    os.makedirs(os.path.dirname(corrupt), exist_ok=True)
    with open(corrupt, "wb") as fh:
        fh.write(gzip.compress(b"07/30/24|1|x\n")[:12])

    read = read_aqi_daily_files(aqi_lines_from_files(spark, root))
    expected = read_aqi_daily_files(t.aqi_file_lines.where(
        F.col("source_file").like("%/2024/202401%")))

    def norm(df):
        # Empty text and NULL are the same thing in a delimited file.
        return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())

    assert len(lines) > 0
    assert norm(read) == norm(expected)


def test_concat_batches_keeps_repeats_and_fills_missing(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, v string")
    b = spark.createDataFrame([(2,)], "id int")
    rows = sorted(map(tuple, concat_batches(a, b).collect()), key=repr)
    assert rows == [(1, "x"), (1, "x"), (2, None)]

"""Scan stored tables with their explicit schemas.

A folder of tables holds one Parquet file or directory per table, named
``<table>.parquet``. Scans are lazy, so Catalyst prunes columns and pushes
filters into the Parquet reader.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from emberline import schemas


def table_path(base_dir: str, name: str) -> str:
    return posixpath.join(base_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).fire_days``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def concat_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate batches (cities, yearly chunks, pages) by column name, keeping repeats.

    Columns missing from a batch are NULL.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)

"""Data-quality checks on daily models: NULL keys and repeated keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, model: str, cols: Sequence[str] = ("city", "date")) -> DataFrame:
    """One row per column: ``model, column_name, null_count, passed``; one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count"))
        for c in cols])).alias("r"))
    return stacked.select(F.lit(model).alias("model"), "r.column_name", "r.null_count",
                          (F.col("r.null_count") == 0).alias("passed"))


def check_unique(df: DataFrame, model: str, cols: Sequence[str] = ("city", "date")) -> DataFrame:
    """Key values (NULL a value) that occur more than once, with their ``row_count``."""
    dup = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
    return dup.select(F.lit(model).alias("model"), *cols, "row_count")


def check_keys(df: DataFrame, cols: Sequence[str] = ("city", "date")) -> dict[str, int]:
    """Rows with a NULL in each of ``cols``, and under ``repeated`` the key values that occur
    more than once, from one pass over ``df``."""
    keys = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return keys.agg(*[F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_n"))), F.lit(0)).alias(c) for c in cols],
                    F.count_if(F.col("_n") > 1).alias("repeated")).first().asDict()

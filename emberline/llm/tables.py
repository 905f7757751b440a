"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet beside the session's checkpoints and read it back.

    Later steps start from the written rows, so a lost executor or a second use
    does not repeat the work before them. The table goes when the owner of the
    checkpoint folder clears it.
    """
    spark = df.sparkSession
    path = posixpath.join(checkpoint_root(spark), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str = "_row") -> DataFrame:
    """``df``, stored, with a number of its own for each row, also where ids are NULL or repeated."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()))


#: A table of at most this size may be copied to every task.
SMALL_BYTES = 64 << 20


def small_if(df: DataFrame, values: int) -> DataFrame:
    """``df`` marked to be copied to every task if its ``values`` numbers fit :data:`SMALL_BYTES`.

    The caller has counted them, and ``df`` holds nothing wider. Beyond the bound
    a join shuffles both sides.
    """
    return F.broadcast(df) if 16 * values <= SMALL_BYTES else df

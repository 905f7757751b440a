"""Session helpers: the shared folder for checkpoints and written tables."""

from __future__ import annotations

import posixpath
import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared folder. Only a local-mode
    session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="emberline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Folder of the tables the jobs write: ``spark.emberline.warehouse`` or under the checkpoints."""
    configured = spark.conf.get("spark.emberline.warehouse", None)
    return configured or posixpath.join(checkpoint_root(spark), "warehouse")


def streams_root(spark: SparkSession) -> str:
    """Folder for streaming-query checkpoints: ``spark.emberline.streams`` or under the checkpoints."""
    configured = spark.conf.get("spark.emberline.streams", None)
    return configured or posixpath.join(checkpoint_root(spark), "streams")


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a reliable checkpoint and continue from the written rows.

    Cuts the lineage, so a plan that reads ``df`` twice does not evaluate it
    twice and a lost executor recomputes from the checkpoint, not from the
    sources. The checkpoint goes to the session's checkpoint folder.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

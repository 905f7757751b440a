"""Type-2 history of a table (timestamp strategy), as DataFrame operations."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")


def empty_history(spark, source_schema: T.StructType) -> DataFrame:
    fields = list(source_schema.fields) + [
        T.StructField("updated_at_ts", T.TimestampNTZType()),
        T.StructField("scd_id", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
    ]
    return spark.createDataFrame([], T.StructType(fields))


def snapshot_merge(history: DataFrame, source: DataFrame, key: Column,
                   run_ts: _dt.datetime, updated_at: Column | None = None) -> DataFrame:
    """Merge ``source`` into ``history`` and return the new history.

    ``key`` is evaluated on source and history rows; ``updated_at`` defaults to
    the row's ``date`` at midnight. Rules per key:

    * no open history row: every source row with the key is inserted, open;
    * a source ``updated_at`` later than the open rows': they are closed at
      that time and the newer source rows inserted;
    * not later: nothing changes, even if other columns differ;
    * an open key missing from the source is closed at ``run_ts``.
    """
    ts_expr = updated_at if updated_at is not None else F.col("date").cast("timestamp_ntz")
    # From text, so the value never depends on the session or process time zone.
    run = F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz")
    src = (source.withColumn("updated_at_ts", ts_expr)
           .withColumn("_key", key)
           .withColumn("updated_at", F.col("updated_at_ts")))
    cols = [c for c in history.columns]

    hist = history.withColumn("_key", key)
    closed = hist.where(F.col("valid_to").isNotNull())
    open_rows = hist.where(F.col("valid_to").isNull())

    src_latest = src.groupBy("_key").agg(F.max("updated_at").alias("_src_ts"))
    open_latest = open_rows.groupBy("_key").agg(F.max("updated_at").alias("_open_ts"))

    # Open rows: close when the key left the source or has a newer version.
    checked = open_rows.join(src_latest, "_key", "left")
    valid_to = (F.when(F.col("_src_ts").isNull(), run)
                .when(F.col("_src_ts") > F.col("updated_at"), F.col("_src_ts")))
    kept = checked.withColumn("valid_to", valid_to).drop("_src_ts")

    # Source rows: insert when the key has no open row, or is newer than it.
    cand = src.join(open_latest, "_key", "left")
    inserts = cand.where(F.col("_open_ts").isNull() | (F.col("updated_at") > F.col("_open_ts")))
    inserts = inserts.drop("_open_ts").withColumns({
        "valid_from": F.col("updated_at"),
        "valid_to": F.lit(None).cast("timestamp_ntz"),
        "scd_id": F.md5(F.concat_ws("|", F.col("_key"),
                                    F.date_format(F.col("updated_at"), "yyyy-MM-dd HH:mm:ss"))),
    })
    return (closed.unionByName(kept).unionByName(inserts.select(*cols, "_key"))
            .drop("_key").select(*cols))

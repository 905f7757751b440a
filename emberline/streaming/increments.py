"""Run the weather, fire and AQI increments continuously as payload files land.

Each stream reads landed payload files with a fixed schema and processes each
micro-batch with ``foreachBatch``. The state a batch needs from earlier
batches (newest weather values per key, incomplete fire fetches and the
winning fire fetch per city-day, AQI fetches already appended) is kept as
Parquet folders named by batch id under the stream's checkpoint folder:
batch ``n`` reads the state of batch ``n-1`` and writes its own, so a batch
replayed after a failure rewrites the same folder with the same rows, and a
restart resumes from the last committed batch. Each batch commits only its
state (a few rows per touched key), never the whole table: the published
table is the stored base table merged with the newest committed state.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from emberline import schemas
from emberline.operators.store import reject_repeated_keys, upsert
from emberline.plans import ingest
from emberline.session import streams_root
from emberline.sources.tables import table_path


def landed_stream(spark: SparkSession, path: str, schema, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed Parquet payload files under ``path`` (optionally filtered by file name)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def epoch_path(root: str, name: str, epoch: int) -> str:
    return posixpath.join(root, name, f"batch={epoch}")


def latest_epoch(spark: SparkSession, root: str, name: str, epoch: int) -> DataFrame | None:
    """The state folder of the newest batch before ``epoch`` that wrote one."""
    for prev in range(epoch - 1, -1, -1):
        df = _read_or_none(spark, epoch_path(root, name, prev))
        if df is not None:
            return df
    return None


def _newest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The folder of the newest committed batch under ``root/name``, or None."""
    every = _read_or_none(spark, posixpath.join(root, name))
    if every is None:
        return None
    last = every.agg(F.max("batch")).first()[0]
    return None if last is None else spark.read.parquet(epoch_path(root, name, last))


def run_stream(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool = True):
    query = (stream.writeStream.foreachBatch(batch_fn)
             .option("checkpointLocation", posixpath.join(checkpoint, "progress")))
    query = query.trigger(availableNow=True) if available_now else query
    return query.start()


def landed_table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Stream of a landed payload table, be it one Parquet file or a folder of part files.

    A single file is streamed from its parent folder by its name, as a stream's
    source must be a folder.
    """
    path, schema = table_path(base_dir, name), schemas.TABLES[name]
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and posixpath.basename(files[0]) == posixpath.basename(path):
        return landed_stream(spark, base_dir, schema, glob=posixpath.basename(path))
    return landed_stream(spark, path, schema)


def stream_checkpoint(spark: SparkSession, name: str, base_dir: str) -> str:
    """The one checkpoint folder of a stream over a table folder, so a later call goes on from it."""
    source = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return posixpath.join(streams_root(spark), name, source)


# ------------------------------------------------------------------ weather

WEATHER_STATE_COLUMNS = ["fetch_id", "fetched_at"] + list(schemas.WEATHER_COLUMNS)


def weather_stream_batch(spark: SparkSession, locations: DataFrame,
                         checkpoint: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: merge the batch's newest rows per key into the state."""
    key = list(schemas.WEATHER_KEY)

    def process(batch: DataFrame, epoch: int) -> None:
        # A fetch that lands again counts once, in this batch or after earlier ones.
        fresh = ingest.weather_increment_batch(batch.dropDuplicates(["fetch_id"]), locations) \
            .select(*WEATHER_STATE_COLUMNS)
        prev = latest_epoch(spark, checkpoint, "state", epoch)
        if prev is not None:
            fresh = fresh.join(prev.select("fetch_id", *key), ["fetch_id", *key], "left_anti")
        merged = fresh if prev is None else prev.select(*WEATHER_STATE_COLUMNS).unionByName(fresh)
        winners = ingest.newest_fetch_per_key(merged, key)
        winners = reject_repeated_keys(winners, key)
        winners.write.mode("overwrite").parquet(epoch_path(checkpoint, "state", epoch))

    return process


def weather_stream_table(spark: SparkSession, base: DataFrame, checkpoint: str) -> DataFrame:
    """The stored weather table upserted with the newest committed stream state."""
    state = _newest(spark, checkpoint, "state")
    base = base.select(*schemas.WEATHER_COLUMNS)
    if state is None:
        return base
    return upsert(base, state.select(*schemas.WEATHER_COLUMNS), list(schemas.WEATHER_KEY))


# --------------------------------------------------------------------- fire

FIRE_OWNER_COLUMNS = ["fetch_date", "fetched_at"] + list(schemas.FIRE_DAYS.fieldNames())


def fire_stream_batch(spark: SparkSession, checkpoint: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: settle complete fetches and keep the newest per city-day."""
    fetch_key = ["city", "fetch_date", "fetched_at"]
    page_cols = schemas.FIRE_CURRENT_PAGES.fieldNames()

    def process(batch: DataFrame, epoch: int) -> None:
        pending = latest_epoch(spark, checkpoint, "pending", epoch)
        pages = batch.select(*page_cols)
        if pending is not None:
            pages = pending.select(*page_cols).unionByName(pages)
        fetches = ingest.fire_fetches(pages)
        ready = fetches.where(F.col("complete")).select(*fetch_key)
        waiting = pages.join(ready, fetch_key, "left_anti")
        settled = pages.join(ready, fetch_key, "left_semi")
        rows = ingest.fire_increment_rows_with_owner(settled)

        prev = latest_epoch(spark, checkpoint, "owners", epoch)
        owners = rows if prev is None else prev.select(*FIRE_OWNER_COLUMNS).unionByName(rows)
        owners = owners.groupBy("city", "date").agg(
            F.max_by(F.struct(*FIRE_OWNER_COLUMNS), F.struct("fetch_date", "fetched_at"))
            .alias("_o")).select("_o.*")

        waiting.write.mode("overwrite").parquet(epoch_path(checkpoint, "pending", epoch))
        owners.write.mode("overwrite").parquet(epoch_path(checkpoint, "owners", epoch))

    return process


def fire_stream_table(spark: SparkSession, base: DataFrame, checkpoint: str) -> DataFrame:
    """The stored fire table with the city-days settled by the stream replaced."""
    owners = _newest(spark, checkpoint, "owners")
    base = base.select(*schemas.FIRE_DAYS.fieldNames())
    if owners is None:
        return base
    return upsert(base, owners.select(*schemas.FIRE_DAYS.fieldNames()), list(schemas.FIRE_KEY))


# ---------------------------------------------------------------------- AQI


def aqi_stream_batch(spark: SparkSession, checkpoint: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: append each new fetch's peak once, keyed by fetch id."""

    def process(batch: DataFrame, epoch: int) -> None:
        peaks = ingest.peak_fetch_rows(batch)
        done = _read_or_none(spark, posixpath.join(checkpoint, "appended"))
        if done is not None:
            earlier = done.where(F.col("batch") < epoch).select("fetch_id")
            peaks = peaks.join(earlier, "fetch_id", "left_anti")
        peaks.dropDuplicates(["fetch_id"]).write.mode("overwrite").parquet(
            epoch_path(checkpoint, "appended", epoch))

    return process


# ---------------------------------------------------------------- run jobs


def run_weather_stream(spark: SparkSession, source: DataFrame, base: DataFrame,
                       locations: DataFrame, checkpoint: str) -> DataFrame:
    """Process all landed weather payloads; returns the published table (``base`` if none landed)."""
    query = run_stream(source, weather_stream_batch(spark, locations, checkpoint), checkpoint)
    query.awaitTermination()
    return weather_stream_table(spark, base, checkpoint)


def run_fire_stream(spark: SparkSession, source: DataFrame, base: DataFrame,
                    checkpoint: str) -> DataFrame:
    """Process all landed current-fire pages; returns the published table."""
    query = run_stream(source, fire_stream_batch(spark, checkpoint), checkpoint)
    query.awaitTermination()
    return fire_stream_table(spark, base, checkpoint)


def aqi_stream_table(spark: SparkSession, base: DataFrame, checkpoint: str) -> DataFrame:
    """The stored AQI rows plus every fetch appended by the stream so far."""
    appended = _read_or_none(spark, posixpath.join(checkpoint, "appended"))
    if appended is None:
        return base.select(*schemas.AQI_DAYS.fieldNames())
    return base.unionByName(appended.drop("fetch_id", "batch"), allowMissingColumns=True) \
        .select(*schemas.AQI_DAYS.fieldNames())


def run_aqi_stream(spark: SparkSession, source: DataFrame, base: DataFrame,
                   checkpoint: str) -> DataFrame:
    """Process all landed observation payloads; returns the stored table with the appends."""
    query = run_stream(source, aqi_stream_batch(spark, checkpoint), checkpoint)
    query.awaitTermination()
    return aqi_stream_table(spark, base, checkpoint)

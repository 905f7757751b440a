"""Keep one row of current conditions per city while observations, weather and fires land.

The three landed feeds are one stream, so one checkpoint covers them, and a batch may
hold any mix of them. What is kept between batches is small: per city the newest values
of each feed with the times that make them the newest, and the pages of fire fetches
that aren't complete yet. Every value is the greatest by those times, so the table is
the same for any order and any number of batches, and landing something again changes
nothing. After each batch the table is published in one step.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline import schemas
from emberline.operators.store import TableStore
from emberline.plans import ingest
from emberline.sources.payloads import peak_observations
from emberline.streaming.increments import epoch_path, latest_epoch, run_stream

FEEDS = ("aqi_observation_payloads", "weather_payloads", "fire_current_pages")
WEATHER = ("temp_max", "precipitation_sum", "wind_speed_10m_max", "weather_code")


def one_stream(streams: dict[str, DataFrame]) -> DataFrame:
    """The three feeds in one stream: each row fills the column named after its table."""
    rows = [stream.select(F.struct(*stream.columns).alias(name)) for name, stream in streams.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)


def _newest(rows: DataFrame, feed: str, order: list[str], values: list[str]) -> DataFrame:
    """Per city the greatest row by ``order``, as one struct."""
    return rows.groupBy("city").agg(F.max(F.struct(*order, *[v for v in values if v not in order])).alias(feed))


def _merged(parts: list[DataFrame]) -> DataFrame:
    """Per city the greatest struct of each feed over all ``parts``."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy("city").agg(*[F.max(c).alias(c) for c in rows.columns if c != "city"])


def status_batch(spark: SparkSession, locations: DataFrame, checkpoint: str, table: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: merge the batch into the newest values and publish ``table``.

    Batch ``n`` reads what batch ``n - 1`` kept and writes its own folder, so one that
    is repeated after a failure gives the same.
    """
    pages_of = schemas.FIRE_CURRENT_PAGES.fieldNames()

    def process(batch: DataFrame, epoch: int) -> None:
        landed = {name: batch.where(F.col(name).isNotNull()).select(f"{name}.*") for name in FEEDS}
        air = _newest(peak_observations(landed[FEEDS[0]]), "air", ["fetched_at", "fetch_id"], ["aqi", "parameter"])
        days = ingest.weather_increment_batch(landed[FEEDS[1]], locations)
        weather = _newest(days, "weather", ["date", "fetched_at", "fetch_id"], list(WEATHER))

        pages, waiting = landed[FEEDS[2]].select(*pages_of), latest_epoch(spark, checkpoint, "pending", epoch)
        if waiting is not None:
            pages = pages.unionByName(waiting.select(*pages_of))
        # A page that landed twice counts once.
        pages = pages.dropDuplicates(["fetch_id"])
        fetch = ["city", "fetch_date", "fetched_at"]
        ready = ingest.fire_fetches(pages).where("complete").select(*fetch)
        pages.join(ready, fetch, "left_anti").write.mode("overwrite").parquet(epoch_path(checkpoint, "pending", epoch))
        burning = ingest.fire_increment_rows_with_owner(pages.join(ready, fetch, "left_semi"))
        fire = _newest(burning, "fire", ["date", "fetch_date", "fetched_at"], ["incident_count", "total_acres"])

        before = latest_epoch(spark, checkpoint, "newest", epoch)
        newest = _merged([air, weather, fire] + ([] if before is None else [before]))
        path = epoch_path(checkpoint, "newest", epoch)
        newest.write.mode("overwrite").parquet(path)
        TableStore(spark).overwrite(table, city_status(spark.read.schema(newest.schema).parquet(path), locations))

    return process


def city_status(newest: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per city; a feed that has nothing for it leaves its columns NULL."""
    value = lambda feed, name, out: F.col(f"{feed}.{name}").alias(out)
    return locations.select("city").distinct().join(newest, "city", "left").select(
        "city", value("air", "aqi", "aqi"), value("air", "parameter", "aqi_parameter"), value("air", "fetched_at", "aqi_fetched_at"),
        value("weather", "date", "weather_date"), *[value("weather", name, name) for name in WEATHER],
        value("fire", "date", "fire_date"), value("fire", "incident_count", "incident_count"),
        value("fire", "total_acres", "total_acres"))


def run_city_status(spark: SparkSession, streams: dict[str, DataFrame], locations: DataFrame,
                    checkpoint: str, table: str) -> DataFrame:
    """Process everything that has landed and return the published table."""
    run_stream(one_stream(streams), status_batch(spark, locations, checkpoint, table), checkpoint).awaitTermination()
    return TableStore(spark).read(table)

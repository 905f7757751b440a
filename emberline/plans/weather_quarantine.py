"""Accept or refuse each city's nightly weather batch as a whole before it is upserted.

A delivery that holds a day twice doesn't say which values are right, and taking one at
random would change from run to run. Such a batch changes nothing, not even its good
day; it is kept whole until someone has looked at it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.parsing import utc_date


def weather_batches(deliveries: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per batch: a known city's distinct ``deliveries`` of one UTC day ``batch_date``.

    Only that day and the one before count. Of each, the newest delivery holding it
    decides (latest ``fetched_at``, then larger ``fetch_id``): the day is repeated if that
    delivery holds it more than once, or if several different ones are equally new.
    Repeats on other days or in older deliveries do no harm. ``accepted`` batches repeat
    neither day.
    """
    known = deliveries.join(locations.select("city").distinct(), "city", "left_semi")
    rows = known.select("city", utc_date(F.col("fetched_at")).alias("batch_date"), "fetched_at", "fetch_id", "daily.time")
    counted = rows.groupBy("city", "batch_date").agg(F.count("*").alias("fetches"))
    held = (rows.withColumn("date", F.explode("time")).withColumn("date", F.try_to_date("date", "yyyy-MM-dd"))
            .where(F.col("date").between(F.date_sub("batch_date", 1), F.col("batch_date"))))
    times = held.groupBy("city", "batch_date", "date", "fetched_at", "fetch_id").agg(F.count("*").alias("times"))
    newest = times.groupBy("city", "batch_date", "date").agg(
        F.max_by("times", F.struct("fetched_at", "fetch_id")).alias("times"))
    days = newest.groupBy("city", "batch_date").agg(
        F.count("*").alias("days"), F.count_if(F.col("times") > 1).alias("repeated_days"))
    return (counted.join(days, ["city", "batch_date"], "left").na.fill(0, ["days", "repeated_days"])
            .withColumn("accepted", F.col("repeated_days") == 0))


def split_deliveries(deliveries: DataFrame, batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The deliveries of accepted and of refused batches."""
    batch = [F.col("city"), utc_date(F.col("fetched_at"))]
    judged = batches.select(F.col("city").alias("_city"), F.col("batch_date").alias("_date"), "accepted")
    marked = deliveries.join(judged, (batch[0] == F.col("_city")) & (batch[1] == F.col("_date")))
    return tuple(marked.where(F.col("accepted") == good).select(*deliveries.columns) for good in (True, False))

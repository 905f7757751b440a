"""Reductions to one row per city and day, and calendar completion.

All reductions are single ``groupBy().agg()`` calls whose functions support
partial (map-side) aggregation, so a hot station or city is combined before
the shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.features import aqi_label, haversine_km
from emberline.functions.numeric import round_half_even
from emberline.operators.spatial import radius_match


def most_common(col: Column | str) -> Column:
    """Most frequent non-NULL value; the smallest (binary order) wins a tie; NULL if none."""
    return F.mode(col, deterministic=True)


def most_common_values(rows: DataFrame, keys: Sequence[str], columns: dict[str, str]) -> DataFrame:
    """Per ``keys`` the :func:`most_common` value of each column, for groups of any size.

    ``columns`` maps result names to columns of one type. Equal values are counted
    first, so no task holds all values of a group.
    """
    value = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.col(c).alias("value"))
                                for name, c in columns.items()])).alias("v")
    counts = rows.select(*keys, value).groupBy(*keys, "v.name", "v.value").agg(
        F.count(F.lit(1)).alias("n"))
    best = F.struct((-F.col("n")).alias("n"), F.col("value"))
    return counts.groupBy(*keys).agg(*[
        F.min(F.when((F.col("name") == name) & F.col("value").isNotNull(), best))["value"].alias(name)
        for name in columns])


def _nulls_last(col: Column) -> list[Column]:
    """Sort key parts placing NULL after every value, with no NULL left in the key."""
    return [col.isNull(), F.coalesce(col, F.lit(""))]


def daily_peak_reading(matched: DataFrame) -> DataFrame:
    """Per (date, city): the maximum AQI and the readings' other fields.

    Each field takes its first non-NULL value with readings ordered by AQI
    descending, then aqsid, parameter and site name ascending (NULLs last), so
    fields may come from different readings.
    """
    order = [-F.col("aqi")] + _nulls_last(F.col("aqsid")) + _nulls_last(F.col("parameter")) \
        + _nulls_last(F.col("site_name"))

    def first_non_null(name: str) -> Column:
        key = F.when(F.col(name).isNotNull(), F.struct(*order, F.col(name)))
        return F.min_by(F.col(name), key).alias(name)

    return matched.groupBy("date", "city").agg(
        first_non_null("site_name"), first_non_null("parameter"),
        F.max("aqi").alias("aqi"),
        first_non_null("latitude"), first_non_null("longitude"),
        first_non_null("distance_km"), first_non_null("aqsid"),
    )


def city_peak_readings(readings: DataFrame, locations: DataFrame, km: float) -> DataFrame:
    """:func:`daily_peak_reading` of the readings within ``km`` of each city, however many cities share a reading.

    The readings of a day are numbered in order of their rank and stay together, so
    each city's first number is found where they lie. Pairs of reading and city are
    neither shuffled nor sorted; the numbers are then looked up. Of readings that
    rank alike, the one with the smallest coordinates counts.
    """
    order = [-F.col("aqi")] + _nulls_last(F.col("aqsid")) + _nulls_last(F.col("parameter")) \
        + _nulls_last(F.col("site_name")) + [F.col("latitude"), F.col("longitude")]
    numbered = readings.repartition("date").withColumn(
        "_place", F.row_number().over(Window.partitionBy("date").orderBy(*order)))
    texts = ("site_name", "parameter", "aqsid")
    # A city is near all readings of one spot or none, so only the first with each field can count.
    spot = Window.partitionBy("date", "latitude", "longitude")
    numbered = numbered.withColumn("_firsts", F.array(F.min("_place").over(spot), *[
        F.min(F.when(F.col(c).isNotNull(), F.col("_place"))).over(spot) for c in texts]))
    numbered = numbered.where(F.array_contains("_firsts", F.col("_place"))).drop("_firsts")
    places = numbered.select("date", "latitude", "longitude", F.col("_place").alias("_top"), *[
        F.when(F.col(c).isNotNull(), F.col("_place")).alias(f"_{c}") for c in texts])
    first = radius_match(places, locations, km=km).groupBy("date", "city").agg(
        *[F.min(c).alias(c) for c in ("_top", *[f"_{c}" for c in texts])])
    wanted = first.select("date", "city", "_top", *[f"_{c}" for c in texts], F.explode(F.array_distinct(
        F.array("_top", *[f"_{c}" for c in texts]))).alias("_place"))
    found = wanted.join(numbered, ["date", "_place"])
    value = lambda name, place: F.max(F.when(F.col("_place") == F.col(place), F.col(name))).alias(name)
    peaks = found.groupBy("date", "city").agg(
        *[value(c, f"_{c}") for c in texts], *[value(c, "_top") for c in ("aqi", "latitude", "longitude")])
    centres = locations.select("city", F.col("lat").alias("_clat"), F.col("lon").alias("_clon")).dropDuplicates(["city"])
    return peaks.join(centres, "city").withColumn(
        "distance_km", haversine_km(F.col("latitude"), F.col("longitude"), F.col("_clat"), F.col("_clon"))).drop("_clat", "_clon")


def daily_fire_totals(fires: DataFrame, id_col: str, acres_col: str, incident_col: str,
                      agency_col: str, source_col: str, places: int | None = None,
                      keys: tuple[str, ...] = ("date", "city")) -> DataFrame:
    """Per city and day: incident count (non-NULL ids), acre total/average/maximum and modes.

    An all-NULL acre total is 0; average and maximum stay NULL. With
    ``places`` the acre figures are rounded half to even.
    """
    total = F.coalesce(F.sum(acres_col), F.lit(0.0))
    avg, mx = F.avg(acres_col), F.max(acres_col)
    if places is not None:
        total, avg, mx = (round_half_even(c, places) for c in (total, avg, mx))
    return fires.groupBy(*keys).agg(
        F.count(id_col).alias("incident_count"),
        total.alias("total_acres"), avg.alias("avg_acres"), mx.alias("max_acres"),
        most_common(incident_col).alias("most_common_incident"),
        most_common(agency_col).alias("most_common_agency"),
        most_common(source_col).alias("most_common_source"),
    )


def daily_aqi_by_site(aqi: DataFrame) -> DataFrame:
    """Mean AQI per (city, date, site_name, parameter), NULL a value, with its label."""
    grouped = aqi.groupBy("city", "date", "site_name", "parameter").agg(
        F.avg("aqi").alias("avg_aqi"))
    return grouped.withColumn("aqi_label", aqi_label(F.col("avg_aqi")))


def fill_calendar(daily: DataFrame, cities: DataFrame, start: _dt.date | Column,
                  end: _dt.date | Column, zero_cols=("incident_count", "total_acres")) -> DataFrame:
    """Complete the city x day grid from ``start`` to ``end`` inclusive.

    ``cities`` holds one row per city (column ``city``); each gets every day,
    generated per row with ``sequence``. Added days have 0 in ``zero_cols`` and
    NULL elsewhere. ``start``/``end`` may be literals or columns of ``cities``.
    """
    s = F.lit(start) if isinstance(start, _dt.date) else start
    e = F.lit(end) if isinstance(end, _dt.date) else end
    grid = cities.select("city", F.explode(F.sequence(s, e)).alias("date")).where(
        F.col("date").isNotNull())
    filled = grid.join(daily, ["city", "date"], "left")
    for c in zero_cols:
        filled = filled.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(daily.schema[c].dataType)))
    return filled


def high_episodes(days: DataFrame, value: str, above: float) -> DataFrame:
    """Each city's longest runs of consecutive days on which ``value`` is above ``above``.

    ``days`` holds one row per city and day. Adds ``_run``, the same date for all
    days of a run: the day less its place among the city's high days. The window
    orders one row per high day, however many readings a day had.
    """
    place = F.row_number().over(Window.partitionBy("city").orderBy("date"))
    return days.where(F.col(value) > above).withColumn("_run", F.date_sub("date", place))

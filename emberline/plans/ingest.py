"""Landed feeds to raw daily tables: backfills and daily increments.

Backfills rebuild a raw table for the five-year window before ``as_of``.
Increments recompute the newest days from each landed fetch and merge them
into the stored table: weather and fire replace whole keys (upsert), AQI
appends one peak observation per fetch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline import schemas
from emberline.functions.numeric import round_half_even
from emberline.functions.parsing import fire_date_text, utc_date
from emberline.operators.daily import city_peak_readings, daily_fire_totals, fill_calendar
from emberline.operators.latest import latest_version
from emberline.operators.spatial import box_match
from emberline.operators.store import reject_repeated_keys, upsert
from emberline.session import checkpointed
from emberline.settings import (
    AQI_RADIUS_KM, BACKFILL_DAYS, FIRE_BOX_DEGREES, FIRE_YEAR_LOOKBACK,
)
from emberline.sources.payloads import (
    peak_observations, read_fire_current, read_fire_history, read_weather_payloads,
    valid_aqi_readings,
)

WEATHER_ROUNDED = (
    "temp_max", "temp_mean", "temp_min", "apparent_temp_max", "apparent_temp_mean",
    "apparent_temp_min", "precipitation_sum", "rain_sum", "wind_speed_10m_max",
    "uv_index_max", "uv_index_clear_sky_max",
)


def backfill_window(date_col: str, as_of: _dt.date, days: int = BACKFILL_DAYS):
    """``as_of - days <= date <= as_of - 1``."""
    return F.col(date_col).between(F.date_sub(F.lit(as_of), days), F.date_sub(F.lit(as_of), 1))


# --------------------------------------------------------------------- AQI


def aqi_backfill(lines: DataFrame, locations: DataFrame, as_of: _dt.date,
                 km: float = AQI_RADIUS_KM, days: int = BACKFILL_DAYS) -> DataFrame:
    """Raw AQI table: per (date, city) the peak reading within ``km`` of the city."""
    readings = valid_aqi_readings(lines).where(backfill_window("date", as_of, days))
    peaks = city_peak_readings(readings, locations, km)
    return peaks.select(*schemas.AQI_DAYS.fieldNames())


def aqi_increment_rows(payloads: DataFrame, keep_fetch_id: bool = False) -> DataFrame:
    """Rows to append: one per fetch with a peak observation, other fields NULL."""
    peaks = peak_observations(payloads)
    return peaks.select(
        *(["fetch_id"] if keep_fetch_id else []), "date", "city", F.lit(None).cast("string").alias("site_name"), "parameter", "aqi",
        *[F.lit(None).cast(t).alias(c) for c, t in
          (("latitude", "double"), ("longitude", "double"), ("distance_km", "double"),
           ("aqsid", "string"))])


def peak_fetch_rows(payloads: DataFrame) -> DataFrame:
    """Rows to append with their ``fetch_id``, so a stream can append each fetch once."""
    return aqi_increment_rows(payloads, keep_fetch_id=True)


def append_aqi(stored: DataFrame, payloads: DataFrame) -> DataFrame:
    """Stored AQI rows unchanged plus each fetch's peak observation."""
    return stored.unionByName(aqi_increment_rows(payloads), allowMissingColumns=True) \
        .select(*schemas.AQI_DAYS.fieldNames())


# ----------------------------------------------------------------- weather


def newest_fetch_per_key(rows: DataFrame, keys, order=("fetched_at", "fetch_id")) -> DataFrame:
    """Keep the rows of the newest fetch per key (latest ``fetched_at``, then larger ``fetch_id``)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return rows.withColumn("_rank", F.rank().over(w)).where("_rank = 1").drop("_rank")


def weather_backfill(payloads: DataFrame, locations: DataFrame, as_of: _dt.date,
                     days: int = BACKFILL_DAYS) -> DataFrame:
    """Raw weather table: one row per (city, date) from the newest fetch holding it.

    The newest fetch is the latest ``fetched_at``, then the larger
    ``fetch_id``; one aggregation per key, combined map-side.
    """
    flat = read_weather_payloads(payloads, locations).where(backfill_window("date", as_of, days))
    newest = latest_version(flat, ["city", "date"], "fetched_at")
    return newest.select(*schemas.WEATHER_COLUMNS)


def recent_weather(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """The rows of each fetch for the UTC date of its ``fetched_at`` and the day before."""
    fetch_day = utc_date(F.col("fetched_at"))
    return read_weather_payloads(payloads, locations).where(
        F.col("date").between(F.date_sub(fetch_day, 1), fetch_day))


def weather_increment_batch(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Rounded rows for yesterday and today of each fetch; the newest fetch wins per key.

    A fetch contributes only the UTC date of its ``fetched_at`` and the day
    before. A key held twice by its newest fetch fails the job.
    """
    rounded = recent_weather(payloads, locations).withColumns({c: round_half_even(F.col(c), 2) for c in WEATHER_ROUNDED})
    newest = newest_fetch_per_key(rounded, list(schemas.WEATHER_KEY))
    return newest


def weather_increment(stored: DataFrame, payloads: DataFrame, locations: DataFrame,
                      materialize: bool = True) -> DataFrame:
    """Upsert the increment batch into the stored weather table on its declared key.

    The batch feeds both sides of the upsert; with ``materialize`` it is
    checkpointed so the payloads are read once.
    """
    batch = reject_repeated_keys(
        weather_increment_batch(payloads, locations).select(*schemas.WEATHER_COLUMNS),
        list(schemas.WEATHER_KEY))
    if materialize:
        batch = checkpointed(batch)
    return upsert(stored.select(*schemas.WEATHER_COLUMNS), batch, list(schemas.WEATHER_KEY))


# -------------------------------------------------------------------- fire


#: City-days whose fires one task brings together. It keeps all their pairs until the totals are made.
CITY_DAYS_PER_TASK = 1250


def matched_fire_features(pages: DataFrame, locations: DataFrame, as_of: _dt.date,
                          days: int = BACKFILL_DAYS, degrees: float = FIRE_BOX_DEGREES,
                          year_lookback: int = FIRE_YEAR_LOOKBACK) -> DataFrame:
    """Perimeter features in the window, each paired with every city box it touches.

    Features of a day are brought together first, so totals by day and city are made
    where the pairs are, which are never shuffled. The more cities there are, the fewer
    days share a task: its pairs then fit in memory and aren't spilled.
    """
    feats = read_fire_history(pages).withColumn("date", fire_date_text(F.col("date_cur")))
    feats = feats.where(backfill_window("date", as_of, days)
                        & (F.col("fire_year") >= as_of.year - year_lookback))
    tasks = 1 + days * locations.count() // CITY_DAYS_PER_TASK
    return box_match(feats.repartition(tasks, "date"), locations, degrees=degrees)


def fire_history_backfill(pages: DataFrame, locations: DataFrame, as_of: _dt.date,
                          days: int = BACKFILL_DAYS, degrees: float = FIRE_BOX_DEGREES,
                          year_lookback: int = FIRE_YEAR_LOOKBACK,
                          materialize: bool = True) -> DataFrame:
    """Gap-free raw fire table: per city and day totals; cities with a matched fire get every day.

    The daily totals (one row per matched city-day) give both the values and
    the list of cities; with ``materialize`` they are checkpointed so the
    perimeter feed is read and matched once.
    """
    matched = matched_fire_features(pages, locations, as_of, days, degrees, year_lookback)
    daily = daily_fire_totals(matched, "irwin_id", "gis_acres", "incident", "agency", "source")
    if materialize:
        daily = checkpointed(daily)
    cities = daily.select("city").distinct()
    start, end = as_of - _dt.timedelta(days=days), as_of - _dt.timedelta(days=1)
    filled = fill_calendar(daily, cities, start, end)
    return filled.select(*schemas.FIRE_DAYS.fieldNames())


def fire_fetches(pages: DataFrame) -> DataFrame:
    """One row per fetch (city, fetch_date, fetched_at): failed, complete, error text.

    A fetch failed when any page has an error. It is complete when pages
    ``0..n`` are all present and page ``n`` does not say that more follow
    (a missing flag on the last page counts as no more pages).
    """
    g = pages.groupBy("city", "fetch_date", "fetched_at").agg(
        F.max(F.col("error").isNotNull()).alias("failed"),
        F.min(F.when(F.col("error").isNotNull(), F.col("error"))).alias("error"),
        F.min("page_no").alias("_min_page"), F.max("page_no").alias("_max_page"),
        F.count_distinct("page_no").alias("_pages"),
        F.max_by(F.col("exceeded_transfer_limit"), F.col("page_no")).alias("_more"),
    )
    complete = ((F.col("_min_page") == 0) & (F.col("_pages") == F.col("_max_page") + 1)
                & ~F.coalesce(F.col("_more"), F.lit(False)))
    return g.withColumn("complete", F.col("failed") | complete) \
        .drop("_min_page", "_max_page", "_pages", "_more")


def failed_fire_fetches(pages: DataFrame) -> DataFrame:
    """City-days whose fetches all failed, with the count and the newest failure's error."""
    fetches = fire_fetches(pages)
    per_day = fetches.groupBy("city", "fetch_date").agg(
        F.count_if(~F.col("failed")).alias("_ok"),
        F.count_if(F.col("failed")).alias("failed_fetches"),
        F.max_by(F.col("error"), F.when(F.col("failed"), F.col("fetched_at"))).alias("last_error"),
    )
    return per_day.where("_ok = 0").select("city", "fetch_date",
                                           F.col("failed_fetches").cast("long"), "last_error")


def fire_increment_rows_with_owner(pages: DataFrame, places: int = 3) -> DataFrame:
    """Recomputed rows for yesterday and today of each city's newest successful fetch.

    A city-day covered by two fetch dates takes the later one. Both days of a
    fetch always get a row (count 0, total 0 when it had no features). Each
    row keeps the ``fetch_date`` and ``fetched_at`` of the fetch it came from.
    """
    fetches = fire_fetches(pages).where(~F.col("failed") & F.col("complete"))
    newest = fetches.groupBy("city", "fetch_date").agg(F.max("fetched_at").alias("fetched_at"))
    days = newest.select("city", "fetch_date", "fetched_at",
                         F.explode(F.array(F.date_sub("fetch_date", 1), F.col("fetch_date")))
                         .alias("date"))
    owner = days.groupBy("city", "date").agg(
        F.max_by(F.struct("fetch_date", "fetched_at"), F.col("fetch_date")).alias("_f"))
    owner = owner.select("city", "date", "_f.fetch_date", "_f.fetched_at")

    feats = read_fire_current(pages).where(
        F.col("fire_date").between(F.date_sub("fetch_date", 1), F.col("fetch_date")))
    feats = feats.withColumnRenamed("fire_date", "date").join(
        owner, ["city", "date", "fetch_date", "fetched_at"], "inner")
    daily = daily_fire_totals(feats, "incident_name", "acres", "incident_name", "agency",
                              "incident_type", places=places, keys=("city", "date"))
    filled = owner.join(daily, ["city", "date"], "left")
    filled = filled.withColumns({
        "incident_count": F.coalesce("incident_count", F.lit(0).cast("long")),
        "total_acres": F.coalesce("total_acres", F.lit(0.0)),
    })
    return filled.select("fetch_date", "fetched_at", *schemas.FIRE_DAYS.fieldNames())


def fire_increment_rows(pages: DataFrame, places: int = 3) -> DataFrame:
    """The recomputed fire rows, without their fetch provenance."""
    return fire_increment_rows_with_owner(pages, places).drop("fetch_date", "fetched_at")


def fire_increment(stored: DataFrame, pages: DataFrame, places: int = 3,
                   materialize: bool = True) -> DataFrame:
    """Replace the recomputed city-days in the stored fire table; other rows stay as stored.

    With ``materialize`` the recomputed rows are checkpointed, so the pages
    are read once for both sides of the upsert.
    """
    rows = fire_increment_rows(pages, places)
    if materialize:
        rows = checkpointed(rows)
    return upsert(stored.select(*schemas.FIRE_DAYS.fieldNames()), rows, list(schemas.FIRE_KEY))

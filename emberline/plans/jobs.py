"""Jobs over a folder of stored tables: one function per published query.

Each job takes ``(spark, tables_dir)``, reads the landed and stored tables of
that folder, and returns its result as a DataFrame. Jobs whose result is a
stored table write it through :class:`~emberline.operators.store.TableStore`
and return the table as read back.
"""

from __future__ import annotations

import datetime as _dt
import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline import schemas
from emberline.functions import features as X
from emberline.functions.parsing import fire_date_text, utc_time
from emberline.operators.daily import daily_aqi_by_site as _daily_aqi_by_site
from emberline.operators.daily import most_common_values
from emberline.operators.quality import check_not_null, check_unique
from emberline.operators.running import running_totals, sort_nulls_last
from emberline.operators.snapshot import empty_history
from emberline.operators.spatial import box_match, radius_match
from emberline.operators.store import TableSet, TableStore
from emberline.plans import forecast as fc
from emberline.plans import (
    calibration, history_refresh, ingest, models, nightly, nightly_ingest, rebuild, snapshots, weather_quarantine,
)
from emberline.plans.nightly import (
    AQI_FORECAST, AQI_FORECAST_WITH_POLLUTANT, CITY_STATUS, FIRE_ACTUAL_AND_FORECAST_VIEW, FIRE_FORECAST,
    FORECAST_ANALYTICS, HISTORICAL_ANALYTICS, RAW_AQI, RAW_FIRE, RAW_WEATHER, REALTIME_ANALYTICS,
    REFUSED_WEATHER, SNAPSHOT_FORECAST, SNAPSHOT_HISTORICAL, SNAPSHOT_REALTIME, SNAPSHOT_SITES,
)
from emberline.session import checkpointed
from emberline.settings import DEFAULT_AS_OF, FIRE_MODE_COLUMNS
from emberline.sources import payloads as src
from emberline.sources.tables import Tables
from emberline.streaming import city_status
from emberline.streaming import increments as streams

AS_OF = DEFAULT_AS_OF
log = logging.getLogger(__name__)


BACKTEST_CUTOFFS = tuple(_dt.date(2025 + (5 + i) // 12, (5 + i) % 12 + 1, 1) for i in range(12))


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# ------------------------------------------------------------------ readers


def read_aqi_daily_files(spark, tables_dir):
    """Landed AQI file lines with each line's file day."""
    return src.read_aqi_daily_files(_t(spark, tables_dir).aqi_file_lines)


def read_aqi_observations(spark, tables_dir):
    """Current-observation payloads, one row per array element."""
    return src.read_aqi_observations(_t(spark, tables_dir).aqi_observation_payloads)


def read_weather_payloads(spark, tables_dir):
    """Weather payloads transposed to one row per fetch and day."""
    t = _t(spark, tables_dir)
    return src.read_weather_payloads(t.weather_payloads, t.locations)


def read_fire_history(spark, tables_dir):
    """Perimeter pages flattened to one row per feature."""
    return src.read_fire_history(_t(spark, tables_dir).fire_history_pages)


def read_fire_current(spark, tables_dir):
    """Successful current-fire pages flattened to one row per feature."""
    return src.read_fire_current(_t(spark, tables_dir).fire_current_pages)


def valid_aqi_readings(spark, tables_dir):
    """Typed AQI readings with usable values and coordinates."""
    return src.valid_aqi_readings(_t(spark, tables_dir).aqi_file_lines)


def parse_fire_dates(spark, tables_dir):
    """Each distinct perimeter date text with its parsed date and feature count."""
    feats = src.read_fire_history(_t(spark, tables_dir).fire_history_pages)
    counted = feats.where(F.col("date_cur").isNotNull()).groupBy("date_cur").agg(
        F.count(F.lit(1)).alias("features"))
    return counted.select("date_cur", fire_date_text(F.col("date_cur")).alias("fire_date"),
                          "features")


def failed_fire_fetches(spark, tables_dir):
    """City-days whose current-fire fetches all failed."""
    return ingest.failed_fire_fetches(_t(spark, tables_dir).fire_current_pages)


# ----------------------------------------------------------------- matching


def radius_match_readings(spark, tables_dir):
    """Every valid reading paired with every city within 60 km."""
    t = _t(spark, tables_dir)
    matched = radius_match(src.valid_aqi_readings(t.aqi_file_lines), t.locations)
    return matched.select("date", "aqsid", "site_name", "parameter", "aqi", "latitude",
                          "longitude", "city", "distance_km")


def bbox_match_fires(spark, tables_dir):
    """Every perimeter feature paired with every city box its extent touches."""
    t = _t(spark, tables_dir)
    matched = box_match(src.read_fire_history(t.fire_history_pages), t.locations)
    return matched.select("page_id", "position", "city", "irwin_id", "date_cur", "gis_acres")


# ---------------------------------------------------------------- backfills


def aqi_backfill(spark, tables_dir, as_of=AS_OF):
    """Rebuild the raw AQI table from the landed file lines and store it."""
    t = _t(spark, tables_dir)
    df = ingest.aqi_backfill(t.aqi_file_lines, t.locations, as_of)
    return TableStore(spark).overwrite(RAW_AQI, df)


def weather_backfill(spark, tables_dir, as_of=AS_OF):
    """Rebuild the raw weather table from the landed payloads and store it."""
    t = _t(spark, tables_dir)
    df = ingest.weather_backfill(t.weather_payloads, t.locations, as_of)
    return TableStore(spark).overwrite(RAW_WEATHER, df)


def fire_history_backfill(spark, tables_dir, as_of=AS_OF):
    """Rebuild the gap-free raw fire table from the perimeter feed; keep the old one if empty."""
    t = _t(spark, tables_dir)
    df = ingest.fire_history_backfill(t.fire_history_pages, t.locations, as_of)
    return TableStore(spark).overwrite(RAW_FIRE, df, skip_empty=True)


def high_impact_fire_days(spark, tables_dir, as_of=AS_OF):
    """High-tier fire days of the backfilled daily table with the running burned area."""
    t = _t(spark, tables_dir)
    daily = checkpointed(ingest.fire_history_backfill(t.fire_history_pages, t.locations, as_of))
    running = running_totals(daily, ["city"], "date", [F.col("incident_count")],
                             sums={"cumulative_wildfire_area": F.col("total_acres")})
    tier = X.daily_impact_tier(F.col("incident_count"), F.col("total_acres"))
    out = running.withColumns({
        "wildfire_risk_score": X.wildfire_risk_score(
            F.col("incident_count"), F.col("total_acres"), F.col("max_acres")),
        "daily_impact_tier": tier,
    }).where(F.col("daily_impact_tier") == "High")
    return out.select("city", "date", "incident_count", "total_acres", "max_acres",
                      "wildfire_risk_score", "daily_impact_tier", "cumulative_wildfire_area")


# --------------------------------------------------------------- increments


def aqi_increment(spark, tables_dir):
    """The stored AQI table with each fetch's peak current observation appended."""
    t = _t(spark, tables_dir)
    merged = ingest.append_aqi(t.aqi_days, t.aqi_observation_payloads)
    return TableStore(spark).overwrite(RAW_AQI, merged)


def weather_increment(spark, tables_dir):
    """The stored weather table with the newest two days of every fetch upserted."""
    t = _t(spark, tables_dir)
    merged = ingest.weather_increment(t.weather_days, t.weather_payloads, t.locations)
    return TableStore(spark).overwrite(RAW_WEATHER, merged)


def fire_increment(spark, tables_dir):
    """The stored fire table with the city-days of the newest successful fetches replaced."""
    t = _t(spark, tables_dir)
    merged = ingest.fire_increment(t.fire_days, t.fire_current_pages)
    return TableStore(spark).overwrite(RAW_FIRE, merged)


def weather_increment_stream(spark, tables_dir):
    """The weather upsert run as a stream over the landed weather payload files."""
    t = _t(spark, tables_dir)
    source = streams.landed_table_stream(spark, tables_dir, "weather_payloads")
    checkpoint = streams.stream_checkpoint(spark, "weather_increment", tables_dir)
    table = streams.run_weather_stream(spark, source, t.weather_days, t.locations, checkpoint)
    return TableStore(spark).overwrite(RAW_WEATHER, table)


def fire_increment_stream(spark, tables_dir):
    """The current-fire refresh run as a stream over the landed fetch page files."""
    t = _t(spark, tables_dir)
    source = streams.landed_table_stream(spark, tables_dir, "fire_current_pages")
    checkpoint = streams.stream_checkpoint(spark, "fire_increment", tables_dir)
    table = streams.run_fire_stream(spark, source, t.fire_days, checkpoint)
    return TableStore(spark).overwrite(RAW_FIRE, table)


def aqi_increment_stream(spark, tables_dir):
    """The AQI append run as a stream over the landed observation payload files."""
    t = _t(spark, tables_dir)
    source = streams.landed_table_stream(spark, tables_dir, "aqi_observation_payloads")
    checkpoint = streams.stream_checkpoint(spark, "aqi_increment", tables_dir)
    table = streams.run_aqi_stream(spark, source, t.aqi_days, checkpoint)
    return TableStore(spark).overwrite(RAW_AQI, table)


def city_status_stream(spark, tables_dir):
    """One row of current conditions per city, kept up to date as the three feeds land."""
    checkpoint = streams.stream_checkpoint(spark, "city_status", tables_dir)
    feeds = {name: streams.landed_table_stream(spark, tables_dir, name) for name in city_status.FEEDS}
    # Each table folder has a stream, and so a table, of its own.
    table = f"{CITY_STATUS}_{posixpath.basename(checkpoint)}"
    return city_status.run_city_status(spark, feeds, _t(spark, tables_dir).locations, checkpoint, table)


def nightly_ingest_log(spark, tables_dir):
    """Apply all new fetches to the nightly raw tables and tell what each night changed."""
    tables = nightly_ingest.nightly_tables(spark, tables_dir)
    nightly_ingest.apply_new_fetches(tables, _t(spark, tables_dir))
    return nightly_ingest.ingest_log(tables)


def weather_batch_quarantine(spark, tables_dir):
    """Judge every city's nightly weather batch, upsert the accepted ones and set the others aside."""
    t = _t(spark, tables_dir)
    deliveries = checkpointed(t.weather_redeliveries.distinct())
    batches = checkpointed(weather_quarantine.weather_batches(deliveries, t.locations))
    accepted, refused = weather_quarantine.split_deliveries(deliveries, batches)
    store = TableStore(spark)
    store.overwrite(REFUSED_WEATHER, refused)
    store.overwrite(RAW_WEATHER, ingest.weather_increment(t.weather_days, accepted, t.locations))
    return batches


def rebuild_from_landing(spark, tables_dir, as_of=AS_OF):
    """Rebuild the raw tables and the historical analytics from the landed feeds alone."""
    return rebuild.rebuild_history(rebuild.rebuilt_tables(spark, tables_dir), _t(spark, tables_dir), as_of)


# ---------------------------------------------------------------- forecasts


def outlook_from_landing(spark, tables_dir, as_of=AS_OF):
    """Forecast fires, air and risk from the landed feeds alone."""
    return rebuild.rebuild_outlook(rebuild.rebuilt_tables(spark, tables_dir), _t(spark, tables_dir), as_of)


def fire_aqi_calibration(spark, tables_dir):
    """Per city, how strongly fires raised the AQI, next to the forecast's fixed weights."""
    t = _t(spark, tables_dir)
    return calibration.fire_aqi_calibration(checkpointed(calibration.fire_aqi_observations(t.aqi_days, t.fire_days)))


def seasonal_numeric_forecast(spark, tables_dir, as_of=AS_OF):
    """365-day numeric fire forecast per city."""
    out = fc.seasonal_forecast(_t(spark, tables_dir).fire_days, as_of)
    return out.select("city", "date", "incident_count", "total_acres", "avg_acres", "max_acres")


def categorical_month_forecast(spark, tables_dir, as_of=AS_OF):
    """365-day forecast of each city's most common incident, agency and source."""
    return fc.categorical_forecast(_t(spark, tables_dir).fire_days, as_of)


def seasonal_profiles(spark, tables_dir, as_of=AS_OF):
    """Monthly fire means per city: all years, last year, overall."""
    return fc.seasonal_profiles(_t(spark, tables_dir).fire_days, as_of)


def relative_day_shape(spark, tables_dir, as_of=AS_OF):
    """Day-of-year fire means and ratios to the month mean, per city."""
    return fc.relative_day_shape(_t(spark, tables_dir).fire_days, as_of)


def yoy_scale(spark, tables_dir, as_of=AS_OF):
    """Year-over-year activity scale per city."""
    return fc.yoy_scale(_t(spark, tables_dir).fire_days, as_of)


def fire_forecast_backtest(spark, tables_dir, cutoffs=BACKTEST_CUTOFFS):
    """Forecast error at twelve monthly cutoffs against the next 30 days of actuals."""
    return fc.backtest(_t(spark, tables_dir).fire_days, cutoffs)


def fire_forecast_run_error(spark, tables_dir):
    """Error of each stored fire forecast run on the days whose actuals have landed."""
    t = _t(spark, tables_dir)
    return fc.fire_forecast_run_error(t.fire_forecast_runs, t.fire_days)


def aqi_forecast_run_error(spark, tables_dir):
    """Error of each stored AQI forecast run on the days whose actuals have landed."""
    t = _t(spark, tables_dir)
    return fc.aqi_forecast_run_error(t.aqi_forecast_runs, t.aqi_days)


def _publish_actual_and_forecast(spark, fire_days: DataFrame, forecast: DataFrame) -> DataFrame:
    fc.actual_and_forecast(fire_days, forecast).createOrReplaceTempView(
        FIRE_ACTUAL_AND_FORECAST_VIEW)
    return spark.table(FIRE_ACTUAL_AND_FORECAST_VIEW)


def fire_forecast(spark, tables_dir, as_of=AS_OF):
    """Write the fire forecast table (keeping the old one when empty) and publish the view."""
    t = _t(spark, tables_dir)
    store = TableStore(spark)
    stored = store.overwrite(FIRE_FORECAST, fc.fire_forecast(t.fire_days, as_of),
                             skip_empty=True, sort_within=("city", "date"))
    _publish_actual_and_forecast(spark, t.fire_days, stored)
    return stored


def fire_actual_and_forecast(spark, tables_dir, as_of=AS_OF):
    """Stored actuals and the new forecast as one view."""
    t = _t(spark, tables_dir)
    stored = fire_forecast(spark, tables_dir, as_of)
    return _publish_actual_and_forecast(spark, t.fire_days, stored)


def _aqi_inputs(spark, tables_dir, as_of):
    t = _t(spark, tables_dir)
    return t.aqi_days, t.weather_days, fc.latest_fire_forecast(t.fire_forecast_runs)


def aqi_forecast_simple(spark, tables_dir, as_of=AS_OF):
    """Simple AQI forecast, written to its table."""
    aqi, weather, fire = _aqi_inputs(spark, tables_dir, as_of)
    df = fc.aqi_forecast_simple(aqi, weather, fire, as_of)
    return TableStore(spark).overwrite(AQI_FORECAST, df)


def aqi_forecast_with_pollutant(spark, tables_dir, as_of=AS_OF):
    """Guarded AQI forecast with dominant pollutant; the old table stays when empty."""
    aqi, weather, fire = _aqi_inputs(spark, tables_dir, as_of)
    df = fc.aqi_forecast_with_pollutant(aqi, weather, fire, as_of)
    return TableStore(spark).overwrite(AQI_FORECAST_WITH_POLLUTANT, df, skip_empty=True)


def _history(spark, tables_dir, as_of=AS_OF):
    t = _t(spark, tables_dir)
    return fc.aqi_history(t.aqi_days, t.weather_days, as_of)


def aqi_with_weather(spark, tables_dir, as_of=AS_OF):
    """AQI forecast history rows with that day's weather."""
    return _history(spark, tables_dir, as_of).select(
        "date", "city", "parameter", "aqi", "wind_speed_10m_max", "temp_mean",
        "precipitation_sum")


def base_aqi_by_city(spark, tables_dir, as_of=AS_OF):
    """Mean history AQI per city."""
    return fc.base_aqi(fc.aqi_profile(_history(spark, tables_dir, as_of)))


def weather_scaling_bounds(spark, tables_dir, as_of=AS_OF):
    """Fill values and min-max bounds of the three weather inputs."""
    return fc.scaling_bounds_rows(fc.aqi_profile(_history(spark, tables_dir, as_of)))


def city_weather_factor(spark, tables_dir, as_of=AS_OF):
    """Per-city weather factor, simple and guarded."""
    return fc.city_weather_factor(fc.aqi_profile(_history(spark, tables_dir, as_of)))


def dominant_pollutant(spark, tables_dir, as_of=AS_OF):
    """Per-city pollutant with the highest mean AQI."""
    return fc.dominant_pollutant(fc.aqi_profile(_history(spark, tables_dir, as_of)))


def latest_fire_forecast(spark, tables_dir):
    """Newest fire forecast row per city and day."""
    return fc.latest_fire_forecast(_t(spark, tables_dir).fire_forecast_runs)


def latest_aqi_forecast(spark, tables_dir):
    """Newest AQI forecast row per city, day and pollutant."""
    return fc.latest_aqi_forecast(_t(spark, tables_dir).aqi_forecast_runs)


# ------------------------------------------------------------ daily features


def city_fire_modes(spark, tables_dir):
    """Most common incident, agency and source over each city's whole fire history."""
    fire = _t(spark, tables_dir).fire_days
    return most_common_values(fire, ["city"], {c: c for c in FIRE_MODE_COLUMNS})


def daily_aqi_by_site(spark, tables_dir):
    """Mean stored AQI per city, day, site and pollutant, with its label."""
    return _daily_aqi_by_site(_t(spark, tables_dir).aqi_days).select(
        "city", "date", "site_name", "parameter", "avg_aqi", "aqi_label")


def running_fire_totals(spark, tables_dir):
    """Running incident and acreage totals per city over the stored fire table."""
    fire = _t(spark, tables_dir).fire_days
    within = sort_nulls_last(["incident_count", "total_acres", "avg_acres", "max_acres",
                              *FIRE_MODE_COLUMNS])
    out = running_totals(fire, ["city"], "date", within,
                         sums={"cumulative_incidents": F.col("incident_count"),
                               "cumulative_wildfire_area": F.col("total_acres")})
    return out.select("city", "date", "incident_count", "total_acres", "cumulative_incidents",
                      "cumulative_wildfire_area",
                      X.cumulative_high_impact_area(F.col("cumulative_incidents"),
                                                    F.col("cumulative_wildfire_area"))
                      .alias("cumulative_high_impact_area"))


def running_pollutant_days(spark, tables_dir):
    """Running row count per city and pollutant over the stored AQI table."""
    aqi = _t(spark, tables_dir).aqi_days
    within = sort_nulls_last(["site_name", "aqi", "latitude", "longitude", "distance_km",
                              "aqsid"])
    out = running_totals(aqi, ["city", "parameter"], "date", within, sums={},
                         counts=["days_in_aqi_parameter_type"])
    return out.select("city", "date", "site_name", "parameter", "aqi",
                      "days_in_aqi_parameter_type")


def weather_day_features(spark, tables_dir):
    """Calendar, rain, comfort, weather-type and threshold features of every weather day."""
    w = _t(spark, tables_dir).weather_days
    parts = X.calendar_parts(F.col("date"))
    precip = F.col("precipitation_sum")
    return w.select(
        "city", "date", *[parts[k].alias(k) for k in ("year", "month", "day", "day_of_year")],
        X.season(F.col("date")).alias("season"),
        X.is_rainy_day(precip).alias("is_rainy_day"),
        X.is_heavy_rain_day(precip).alias("is_heavy_rain_day"),
        *[v.alias(k) for k, v in X.weather_flags().items()],
        X.comfort_score(F.col("temp_mean"), F.col("wind_speed_10m_max"), precip)
        .alias("comfort_score"),
        X.weather_type(precip, F.col("uv_index_clear_sky_max")).alias("weather_type"),
    ).select("city", "date", "year", "month", "day", "day_of_year", "season", "is_rainy_day",
             "is_heavy_rain_day", "abnormal_day_uv", "high_uv_day", "abnormal_day_temp_max",
             "heat_wave_day", "abnormal_day_wind", "high_wind_day", "comfort_score",
             "weather_type")


def weather_month_rollup(spark, tables_dir):
    """Per city and calendar month: weather days and how many were rainy, hot, windy or sunny.

    Counts are over the stored rows (repeats counted, like the daily
    features); the comfort mean is over rows with a score.
    """
    w = _t(spark, tables_dir).weather_days
    precip = F.col("precipitation_sum")
    weather = X.weather_flags()
    flags = w.select(
        "city", F.year("date").alias("year"), F.month("date").alias("month"), precip,
        X.is_rainy_day(precip).alias("rainy"), X.is_heavy_rain_day(precip).alias("heavy"),
        weather["heat_wave_day"].alias("heat"), weather["high_wind_day"].alias("wind"),
        weather["high_uv_day"].alias("uv"),
        X.comfort_score(F.col("temp_mean"), F.col("wind_speed_10m_max"), precip).alias("comfort"))
    return flags.groupBy("city", "year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("rainy").cast("long").alias("rainy_days"),
        F.sum("heavy").cast("long").alias("heavy_rain_days"),
        F.sum("heat").cast("long").alias("heat_wave_days"),
        F.sum("wind").cast("long").alias("high_wind_days"),
        F.sum("uv").cast("long").alias("high_uv_days"),
        F.avg("comfort").alias("mean_comfort_score"),
        F.sum(precip).alias("total_precipitation"),
    )


def fire_risk_scores(spark, tables_dir):
    """Risk score, flags, impact tier and area-incident score of every stored fire day."""
    f = _t(spark, tables_dir).fire_days
    n, a, m = F.col("incident_count"), F.col("total_acres"), F.col("max_acres")
    return f.select(
        "city", "date", "incident_count", "total_acres", "max_acres",
        X.wildfire_risk_score(n, a, m).alias("risk_history"),
        X.wildfire_risk_score(n, a, m, null_count_as_zero=True).alias("risk_forecast"),
        X.high_incident_day(n).alias("high_incident_day"),
        X.high_wildfire_area_day(a).alias("high_wildfire_area_day"),
        X.daily_impact_tier(n, a).alias("daily_impact_tier"),
        X.area_incident_impact_score(n, a).alias("area_incident_impact_score"),
    )


def unhealthy_air_episodes(spark, tables_dir):
    """Each city's unbroken stretches of unhealthy air and the fires recorded during them."""
    t = _t(spark, tables_dir)
    return models.unhealthy_air_episodes(t.aqi_days, t.fire_days)


# ------------------------------------------------------------------- models


def _historical_transform(t: Tables) -> DataFrame:
    return models.historical_transform(t.weather_days, t.aqi_days, t.fire_days)


def _forecast_transform(t: Tables) -> DataFrame:
    return models.forecast_transform(t.fire_forecast_runs, t.aqi_forecast_runs)


def historical_transform(spark, tables_dir):
    """Daily weather joined with AQI groups and fire totals, with derived features."""
    return _historical_transform(_t(spark, tables_dir))


def historical_analytics(spark, tables_dir):
    """Write the historical analytics table, ordered by city and date."""
    df = models.historical_analytics(_historical_transform(_t(spark, tables_dir)))
    return TableStore(spark).overwrite(HISTORICAL_ANALYTICS, df).orderBy("city", "date")


def historical_analytics_refresh(spark, tables_dir):
    """Publish the history of the stored tables, apply all fetches, and redo the city-months they change."""
    tables = TableSet(TableStore(spark), nightly_ingest.nightly_tables(spark, tables_dir).name + "_history")
    history_refresh.publish_history(tables, _t(spark, tables_dir))
    nightly_ingest.apply_new_fetches(tables, _t(spark, tables_dir))
    return history_refresh.refresh_history(tables)


def realtime_analytics(spark, tables_dir, as_of=AS_OF):
    """Write the latest-day analytics table."""
    t = _t(spark, tables_dir)
    df = models.realtime_analytics(t.weather_days, t.aqi_days, t.fire_days, as_of)
    return TableStore(spark).overwrite(REALTIME_ANALYTICS, df)


def forecast_transform(spark, tables_dir):
    """Newest fire and AQI forecasts side by side."""
    return _forecast_transform(_t(spark, tables_dir))


def forecast_analytics(spark, tables_dir):
    """Write the forecast analytics table."""
    df = models.forecast_analytics(_forecast_transform(_t(spark, tables_dir)))
    return TableStore(spark).overwrite(FORECAST_ANALYTICS, df)


def city_forecast_rollup(spark, tables_dir):
    """Per-city summary of the forecast horizon."""
    return models.city_forecast_rollup(_forecast_transform(_t(spark, tables_dir)))


# ------------------------------------------------------------------- checks


def _model_frames(t: Tables, as_of: _dt.date) -> dict[str, DataFrame]:
    ht = _historical_transform(t)
    ft = _forecast_transform(t)
    return {
        "historical_transform": ht,
        "historical_analytics": models.historical_analytics(ht),
        "realtime_analytics": models.realtime_analytics(t.weather_days, t.aqi_days,
                                                        t.fire_days, as_of),
        "forecast_transform": ft,
        "forecast_analytics": models.forecast_analytics(ft),
    }


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def model_null_checks(spark, tables_dir, as_of=AS_OF):
    """NULL city and date counts of the five models."""
    frames = _model_frames(_t(spark, tables_dir), as_of)
    return _union([check_not_null(df.select("city", "date"), name)
                   for name, df in frames.items()])


def model_unique_checks(spark, tables_dir, as_of=AS_OF):
    """(city, date) pairs occurring more than once in each of the five models."""
    frames = _model_frames(_t(spark, tables_dir), as_of)
    return _union([check_unique(df.select("city", "date"), name)
                   for name, df in frames.items()])


# ---------------------------------------------------------------- snapshots


def _ts(day: _dt.date, hour: int = 4, minute: int = 20) -> _dt.datetime:
    return _dt.datetime(day.year, day.month, day.day, hour, minute)


def _filtered(t: Tables, cond_weather, cond_aqi, cond_fire):
    return t.weather_days.where(cond_weather), t.aqi_days.where(cond_aqi), \
        t.fire_days.where(cond_fire)


def _snapshot(spark, name: str, runs: list[tuple[DataFrame, _dt.datetime]], key) -> DataFrame:
    """Begin a stored history anew and merge each nightly run's table into it.

    The model checks run on each table first. Failures don't stop the merge; they are
    logged, and all results are kept in the table ``<name>_checks``.
    """
    store, empty = TableStore(spark), empty_history(spark, runs[0][0].schema)
    sources = [(checkpointed(source), run_ts) for source, run_ts in runs]
    report = nightly.Report([])
    for source, run_ts in sources:
        if not nightly.report_checks(report, {f"{name.split('.')[-1]} of {run_ts:%Y-%m-%d}": source}):
            log.warning("model checks failed for %s, run of %s; see %s_checks", name, run_ts, name)
    store.overwrite(f"{name}_checks", report.frame(spark))
    store.start_snapshot(name, empty)
    for source, run_ts in sources:
        history = store.merge_snapshot(name, source, key, run_ts, empty)
    return history


def snapshot_historical_analytics(spark, tables_dir):
    """Type-2 history of the historical analytics table over two nightly runs."""
    t = _t(spark, tables_dir)
    upto = F.col("date") <= F.lit(_dt.date(2026, 6, 30))
    since = F.col("date") >= F.lit(_dt.date(2021, 2, 1))
    run1 = models.historical_analytics(models.historical_transform(*_filtered(t, upto, upto, upto)))
    run2 = models.historical_analytics(models.historical_transform(
        *_filtered(t, since, since, since)))
    return _snapshot(spark, SNAPSHOT_HISTORICAL, [(run1, _ts(_dt.date(2026, 7, 1))),
                                                  (run2, _ts(_dt.date(2026, 7, 2)))],
                     snapshots.daily_key())


def snapshot_realtime_analytics(spark, tables_dir):
    """Type-2 history of the latest-day table over the runs of 2026-06-30 and 2026-07-01."""
    t = _t(spark, tables_dir)
    runs = []
    for day in (_dt.date(2026, 6, 30), _dt.date(2026, 7, 1)):
        runs.append((models.realtime_analytics(t.weather_days, t.aqi_days, t.fire_days, day),
                     _ts(day)))
    return _snapshot(spark, SNAPSHOT_REALTIME, runs, snapshots.daily_key())


def snapshot_forecast_analytics(spark, tables_dir):
    """Type-2 history of the forecast analytics table; run 1 sees runs up to 2026-06-29."""
    t = _t(spark, tables_dir)
    early = F.col("forecast_generated_at") <= F.lit(_dt.date(2026, 6, 29))
    run1 = models.forecast_analytics(models.forecast_transform(
        t.fire_forecast_runs.where(early), t.aqi_forecast_runs.where(early)))
    run2 = models.forecast_analytics(_forecast_transform(t))
    return _snapshot(spark, SNAPSHOT_FORECAST, [(run1, _ts(_dt.date(2026, 6, 30))),
                                                (run2, _ts(_dt.date(2026, 7, 1)))],
                     snapshots.forecast_key())


def site_register_history(spark, tables_dir):
    """Type-2 history of the monitoring-site register over all its nightly runs.

    Of a site that a run lists repeatedly, the row updated last counts, then the
    one with the larger id.
    """
    register = _t(spark, tables_dir).site_register_runs.withColumns(
        {"run_ts": utc_time(F.col("run_ts")), "changed_at": utc_time(F.col("updated_at"))})
    columns = ["row_id", "site_id", "site_name", "parameter", "status", "changed_at"]
    listed = checkpointed(register.groupBy("run_ts", "site_id").agg(
        F.max_by(F.struct(*columns), F.struct("changed_at", "row_id")).alias("site"))
        .select("run_ts", "site.*"))
    store, empty = TableStore(spark), empty_history(spark, listed.select(*columns).schema)
    store.start_snapshot(SNAPSHOT_SITES, empty)
    # One value per night.
    for (run_ts,) in listed.select("run_ts").distinct().orderBy("run_ts").collect():
        store.merge_snapshot(SNAPSHOT_SITES, listed.where(F.col("run_ts") == F.lit(run_ts)).drop("run_ts"),
                             F.col("site_id"), run_ts, empty, updated_at=F.col("changed_at"))
    version = F.md5(F.concat_ws("|", "site_id", F.col("valid_from").cast("string")))
    return store.history(SNAPSHOT_SITES).select(*columns[:-1], "updated_at", "valid_from", "valid_to",
                                             version.alias("scd_id"))


# ------------------------------------------------------------ orchestration


def analytics_build(spark, tables_dir, as_of=AS_OF):
    """Write the three analytics tables, check the five models, snapshot only if all pass."""
    t = _t(spark, tables_dir)
    report = nightly.Report([])
    nightly.build_analytics(spark, TableStore(spark), t.weather_days, t.aqi_days, t.fire_days,
                            t.fire_forecast_runs, t.aqi_forecast_runs, as_of,
                            nightly.nightly_run_ts(as_of), report)
    return report.frame(spark)


def nightly_run(spark, tables_dir, as_of=AS_OF):
    """Increments, fire and AQI forecasts, models, checks and snapshots for one run date."""
    return nightly.nightly(spark, TableStore(spark), _t(spark, tables_dir), as_of)

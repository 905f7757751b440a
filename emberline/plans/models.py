"""The five daily models: historical, latest-day and forecast analytics.

``historical_transform`` joins each usable weather day with its AQI groups
and fire totals; ``historical_analytics`` adds flags, running totals and
tiers; ``realtime_analytics`` keeps the latest day; ``forecast_transform`` and
``forecast_analytics`` do the same for the newest forecasts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions import features as X
from emberline.operators.daily import daily_aqi_by_site, high_episodes
from emberline.operators.running import running_totals, sort_nulls_last
from emberline.plans.forecast import latest_aqi_forecast, latest_fire_forecast

HISTORICAL_TRANSFORM_COLUMNS = (
    "city", "date", "latitude", "longitude", "year", "month", "day", "temp_max", "temp_mean",
    "temp_min", "apparent_temp_max", "apparent_temp_mean", "apparent_temp_min",
    "precipitation_sum", "rain_sum", "precipitation_hours", "precipitation_probability_max",
    "precipitation_probability_mean", "precipitation_probability_min", "weather_code",
    "uv_index_max", "uv_index_clear_sky_max", "wind_speed_10m_max", "season", "is_rainy_day",
    "is_heavy_rain_day", "comfort_score", "avg_aqi", "site_name", "parameter", "aqi_label",
    "incident_count", "total_acres", "avg_acres", "max_acres", "most_common_incident",
    "most_common_agency", "most_common_source", "wildfire_risk_score", "weather_type",
)

HISTORICAL_ANALYTICS_COLUMNS = (
    "city", "date", "year", "month", "season", "temp_max", "temp_mean", "temp_min",
    "wind_speed_10m_max", "uv_index_max", "precipitation_sum", "weather_type", "weather_code",
    "comfort_score", "avg_aqi", "aqi_parameter", "days_in_aqi_parameter_type", "aqi_label",
    "site_name", "incident_count", "total_acres", "avg_acres", "max_acres",
    "most_common_incident", "most_common_agency", "most_common_source", "wildfire_risk_score",
    "area_incident_impact_score", "abnormal_day_uv", "abnormal_day_temp_max",
    "abnormal_day_wind", "heat_wave_day", "high_wind_day", "high_uv_day", "high_incident_day",
    "high_wildfire_area_day", "cumulative_incidents", "cumulative_wildfire_area",
    "daily_impact_tier", "cumulative_high_impact_area",
)

FORECAST_TRANSFORM_COLUMNS = (
    "city", "date", "incident_count", "total_acres", "avg_acres", "max_acres",
    "most_common_incident", "most_common_agency", "most_common_source",
    "wildfire_forecast_generated_at", "aqi", "aqi_parameter", "aqi_is_forecast",
    "aqi_forecast_generated_at", "season", "wildfire_risk_score", "aqi_range",
)

FORECAST_ANALYTICS_COLUMNS = (
    "city", "date", "season", "incident_count", "total_acres", "max_acres",
    "most_common_incident", "most_common_agency", "most_common_source", "wildfire_risk_score",
    "aqi", "aqi_parameter", "aqi_range", "high_incident_day", "high_wildfire_area_day",
    "high_aqi_day", "extreme_risk_day", "forecast_impact_tier", "forecast_days",
    "high_incident_days", "high_wildfire_area_days", "high_aqi_days", "aqi_parameter_types",
    "days_in_aqi_parameter_types", "wildfire_incident_source", "area_impact_level",
)


# ------------------------------------------------------------------ history


def usable_weather(weather_days: DataFrame) -> DataFrame:
    """Weather rows with a mean temperature and a precipitation total, with day features."""
    w = weather_days.where(F.col("temp_mean").isNotNull() & F.col("precipitation_sum").isNotNull())
    parts = X.calendar_parts(F.col("date"))
    return w.withColumns({
        "year": parts["year"], "month": parts["month"], "day": parts["day"],
        "season": X.season(F.col("date")),
        "is_rainy_day": X.is_rainy_day(F.col("precipitation_sum")),
        "is_heavy_rain_day": X.is_heavy_rain_day(F.col("precipitation_sum")),
        "comfort_score": X.comfort_score(F.col("temp_mean"), F.col("wind_speed_10m_max"),
                                         F.col("precipitation_sum")),
        "weather_type": X.weather_type(F.col("precipitation_sum"),
                                       F.col("uv_index_clear_sky_max")),
    })


def scored_fire_days(fire_days: DataFrame) -> DataFrame:
    """Fire rows with their history risk score (NULL when the count is NULL)."""
    return fire_days.withColumn("wildfire_risk_score", X.wildfire_risk_score(
        F.col("incident_count"), F.col("total_acres"), F.col("max_acres")))


def historical_transform(weather_days: DataFrame, aqi_days: DataFrame,
                         fire_days: DataFrame) -> DataFrame:
    """Usable weather days left-joined to AQI groups and fire rows on (city, date).

    Labels and scores are computed on each side before the joins, so they are
    NULL on days the side does not cover. Several matches multiply a day.
    """
    weather = usable_weather(weather_days)
    aqi = daily_aqi_by_site(aqi_days)
    fire = scored_fire_days(fire_days).select(
        "city", "date", "incident_count", "total_acres", "avg_acres", "max_acres",
        "most_common_incident", "most_common_agency", "most_common_source",
        "wildfire_risk_score")
    joined = weather.join(aqi, ["city", "date"], "left").join(fire, ["city", "date"], "left")
    return joined.select(*HISTORICAL_TRANSFORM_COLUMNS)


def historical_analytics(transform: DataFrame, openings: DataFrame | None = None) -> DataFrame:
    """Daily flags, running fire totals, running pollutant-day counts, tiers and scores.

    Running values follow each city's rows by date, site name and pollutant
    (NULLs last); the pollutant count restarts per (city, pollutant).

    ``transform`` may hold some months only. ``openings`` then has the totals before each:
    ``before_incidents`` and ``before_acres`` per city, year and month, and ``before_rows``
    per ``parameter`` besides.
    """
    period = [] if openings is None else ["year", "month"]
    df = transform.withColumnRenamed("parameter", "aqi_parameter")
    df = df.withColumns({
        **X.weather_flags(),
        "high_incident_day": X.high_incident_day(F.col("incident_count")),
        "high_wildfire_area_day": X.high_wildfire_area_day(F.col("total_acres")),
        "daily_impact_tier": X.daily_impact_tier(F.col("incident_count"), F.col("total_acres")),
        "area_incident_impact_score": X.area_incident_impact_score(
            F.col("incident_count"), F.col("total_acres")),
    })
    tie_break = [c for c in df.columns if c not in ("city", "date", "site_name", "aqi_parameter")]
    within = sort_nulls_last(["site_name", "aqi_parameter"] + tie_break)
    daily = df
    df = running_totals(df, ["city", *period], "date", within,
                        sums={"cumulative_incidents": F.col("incident_count"),
                              "cumulative_wildfire_area": F.col("total_acres")}, counts=["_row"])
    # Rows keep that order, by their number: columns that only break ties aren't shuffled again.
    df = running_totals(df, ["city", "aqi_parameter", *period], "date", [F.col("_row")],
                        sums={}, counts=["days_in_aqi_parameter_type"], source=daily)
    if openings is not None:
        before = openings.select(*[F.col(c).alias(f"_{c}") for c in ("city", *period, "parameter")],
                                 "before_rows", "before_incidents", "before_acres")
        df = df.join(before, [F.col(c).eqNullSafe(F.col(f"_{k}")) for c, k in
                              (("city", "city"), ("year", "year"), ("month", "month"), ("aqi_parameter", "parameter"))])
        df = df.withColumns({
            "days_in_aqi_parameter_type": F.col("days_in_aqi_parameter_type") + F.col("before_rows"),
            "cumulative_incidents": F.col("cumulative_incidents") + F.col("before_incidents"),
            "cumulative_wildfire_area": F.col("cumulative_wildfire_area") + F.col("before_acres")})
    df = df.withColumn("cumulative_high_impact_area", X.cumulative_high_impact_area(
        F.col("cumulative_incidents"), F.col("cumulative_wildfire_area")))
    return df.select(*HISTORICAL_ANALYTICS_COLUMNS)


def latest_date(transform: DataFrame, as_of: _dt.date):
    """The latest date on or before ``as_of`` over all rows, or None."""
    return transform.where(F.col("date") <= F.lit(as_of)).agg(F.max("date")).first()[0]


def realtime_analytics(weather_days: DataFrame, aqi_days: DataFrame, fire_days: DataFrame,
                       as_of: _dt.date) -> DataFrame:
    """All joined rows of the latest date on or before ``as_of``, across all cities.

    The latest date is that of the usable weather rows (the joins keep every
    such row); it is resolved first so that all three scans read one day only.
    """
    day = latest_date(usable_weather(weather_days), as_of)
    if day is None:
        return historical_transform(weather_days, aqi_days, fire_days).where(F.lit(False))
    on_day = F.col("date") == F.lit(day)
    return historical_transform(weather_days.where(on_day), aqi_days.where(on_day),
                                fire_days.where(on_day))


def unhealthy_air_episodes(aqi_days: DataFrame, fire_days: DataFrame, above: float = 100.0) -> DataFrame:
    """Per city each unbroken stretch of days with an AQI above ``above``, and its fires.

    A day's AQI is its highest reading; missing readings don't count, and a day
    without any ends a stretch. Fire totals are 0 without fire rows.
    """
    aqi = aqi_days.where(F.col("aqi").isNotNull() & ~F.isnan("aqi") & F.col("date").isNotNull()) \
        .groupBy("city", "date").agg(F.max("aqi").alias("aqi"))
    fire = fire_days.groupBy("city", "date").agg(F.sum("incident_count").alias("incidents"),
                                                 F.sum("total_acres").alias("acres"))
    # Every day of a stretch has a row, so its fires are those of these days.
    days = high_episodes(aqi, "aqi", above).join(fire, ["city", "date"], "left")
    return days.groupBy("city", "_run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("days"), F.max("aqi").alias("peak_aqi"),
        F.min(F.struct((-F.col("aqi")).alias("k"), F.col("date")))["date"].alias("peak_date"),
        F.avg("aqi").alias("mean_aqi"),
        F.coalesce(F.sum("incidents"), F.lit(0)).cast("long").alias("incident_count"),
        F.coalesce(F.sum("acres"), F.lit(0.0)).alias("total_acres")).drop("_run")


# ----------------------------------------------------------------- forecast


def forecast_transform(fire_runs: DataFrame, aqi_runs: DataFrame) -> DataFrame:
    """Newest fire and AQI forecasts side by side, one row per matching pollutant."""
    fire = latest_fire_forecast(fire_runs).select(
        "city", "date", "incident_count", "total_acres", "avg_acres", "max_acres",
        "most_common_incident", "most_common_agency", "most_common_source",
        F.col("forecast_generated_at").alias("wildfire_forecast_generated_at"))
    aqi = latest_aqi_forecast(aqi_runs).select(
        "city", "date", "aqi", F.col("parameter").alias("aqi_parameter"),
        F.col("is_forecast").alias("aqi_is_forecast"),
        F.col("forecast_generated_at").alias("aqi_forecast_generated_at"))
    joined = fire.join(aqi, ["city", "date"], "left")
    joined = joined.withColumns({
        "season": X.season(F.col("date")),
        "wildfire_risk_score": X.wildfire_risk_score(
            F.col("incident_count"), F.col("total_acres"), F.col("max_acres"),
            null_count_as_zero=True).cast("double"),
        "aqi_range": X.aqi_range(F.col("aqi")),
    })
    return joined.select(*FORECAST_TRANSFORM_COLUMNS)


def city_rollup(days: DataFrame) -> DataFrame:
    """Per city over the forecast days: counts, flag sums, pollutant variety and impact level."""
    agg = days.groupBy("city").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("date").alias("forecast_days"),
        F.sum("high_incident_day").cast("long").alias("high_incident_days"),
        F.sum("high_wildfire_area_day").cast("long").alias("high_wildfire_area_days"),
        F.sum("high_aqi_day").cast("long").alias("high_aqi_days"),
        F.count_distinct("aqi_parameter").alias("aqi_parameter_types"),
        F.max("wildfire_risk_score").alias("max_risk"),
        F.max("most_common_incident").alias("wildfire_incident_source"),
    )
    return agg.withColumns({
        "days_in_aqi_parameter_types": F.col("total_rows"),
        "area_impact_level": X.area_impact_level(
            F.col("high_incident_days"), F.col("high_wildfire_area_days"),
            F.col("high_aqi_days"), F.col("max_risk")),
    })


def forecast_flags(transform: DataFrame) -> DataFrame:
    return transform.withColumns({
        "high_incident_day": X.high_incident_day(F.col("incident_count")),
        "high_wildfire_area_day": X.high_wildfire_area_day(F.col("total_acres")),
        "high_aqi_day": X.high_aqi_day(F.col("aqi")),
        "extreme_risk_day": X.extreme_risk_day(F.col("wildfire_risk_score"), F.col("aqi")),
        "forecast_impact_tier": X.forecast_impact_tier(
            F.col("incident_count"), F.col("total_acres"), F.col("wildfire_risk_score")),
    })


def forecast_analytics(transform: DataFrame) -> DataFrame:
    """Forecast flags and tiers, with the city rollup repeated on each of its rows."""
    days = forecast_flags(transform)
    rollup = city_rollup(days).drop("total_rows", "max_risk")
    return days.join(rollup, "city", "left").select(*FORECAST_ANALYTICS_COLUMNS)


def city_forecast_rollup(transform: DataFrame) -> DataFrame:
    """The city rollup of the forecast horizon as its own table."""
    return city_rollup(forecast_flags(transform)).select(
        "city", "total_rows", "days_in_aqi_parameter_types", "forecast_days",
        "high_incident_days", "high_wildfire_area_days", "high_aqi_days",
        "aqi_parameter_types", "max_risk", "wildfire_incident_source", "area_impact_level")

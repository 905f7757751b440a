"""Derived daily features: distances, calendar parts, labels, flags, scores.

Comparisons with NULL are false throughout, so a NULL measure never raises a
flag or a tier; scores that need a value are NULL-guarded explicitly, because
Spark's ``greatest``/``least`` skip NULL arguments.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions.numeric import flag
from emberline.settings import EARTH_RADIUS_KM


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def calendar_parts(date: Column) -> dict[str, Column]:
    """Year, month, day of month and day of year of a date."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "day_of_year": F.dayofyear(date),
    }


def one_year_ago(date: Column) -> Column:
    """The same day a year earlier; 29 February becomes 28 February."""
    return F.add_months(date, -12)


def season(date: Column) -> Column:
    """Meteorological season of a date's month."""
    m = F.month(date)
    return (F.when(m.isin(12, 1, 2), "Winter")
            .when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer")
            .otherwise("Fall"))


def is_rainy_day(precip: Column) -> Column:
    return flag(precip > 0)


def is_heavy_rain_day(precip: Column) -> Column:
    return flag(precip >= 10)


def aqi_label(aqi: Column) -> Column:
    """Health label of an AQI value; NULL falls through to the last label."""
    return (F.when(aqi <= 50, "Good")
            .when(aqi <= 100, "Moderate")
            .when(aqi <= 150, "Unhealthy for Sensitive Groups")
            .when(aqi <= 200, "Unhealthy")
            .when(aqi <= 300, "Very Unhealthy")
            .otherwise("Hazardous"))


def aqi_range(aqi: Column) -> Column:
    """Coarse AQI band of a forecast; NULL falls through to the last band."""
    return F.when(aqi <= 50, "Good").when(aqi <= 100, "Bad").otherwise("Terrible")


def comfort_score(temp_mean: Column, wind: Column, precip: Column) -> Column:
    """Outdoor comfort 0..100; NULL when the temperature or the wind is NULL."""
    raw = (F.lit(100.0)
           - 3 * F.greatest(F.lit(0.0), temp_mean - 25)
           - 3 * F.greatest(F.lit(0.0), 15 - temp_mean)
           - F.lit(0.5) * wind
           - F.when(precip > 0, F.lit(10.0)).otherwise(F.lit(0.0)))
    return F.when(temp_mean.isNotNull() & wind.isNotNull(),
                  F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)))


def weather_type(precip: Column, uv_clear_sky: Column) -> Column:
    return (F.when(precip >= 10, "Heavy Rain")
            .when(precip > 0, "Rain")
            .when(uv_clear_sky >= 7, "Sunny")
            .otherwise("Clear Skies"))


def wildfire_risk_score(count: Column, total: Column, max_acres: Column,
                        null_count_as_zero: bool = False) -> Column:
    """``min(100, 2*count + 20*(total > 50) + 10*(max > 20))``.

    A NULL count gives NULL, or counts as 0 when ``null_count_as_zero``.
    """
    n = F.coalesce(count, F.lit(0)) if null_count_as_zero else count
    score = (2 * n
             + F.when(total > 50, F.lit(20)).otherwise(F.lit(0))
             + F.when(max_acres > 20, F.lit(10)).otherwise(F.lit(0)))
    return F.when(n.isNotNull(), F.least(F.lit(100), score))


def weather_flags(df_cols: dict[str, Column] | None = None) -> dict[str, Column]:
    """UV, heat and wind threshold flags of a weather day, as 1/0 columns."""
    c = df_cols or {}
    uv = c.get("uv_index_max", F.col("uv_index_max"))
    tmax = c.get("temp_max", F.col("temp_max"))
    wind = c.get("wind_speed_10m_max", F.col("wind_speed_10m_max"))
    return {
        "abnormal_day_uv": flag(uv >= 6),
        "high_uv_day": flag(uv >= 8),
        "abnormal_day_temp_max": flag(tmax >= 32),
        "heat_wave_day": flag(tmax >= 35),
        "abnormal_day_wind": flag(wind >= 30),
        "high_wind_day": flag(wind >= 40),
    }


def high_incident_day(count: Column) -> Column:
    return flag(count >= 5)


def high_wildfire_area_day(total: Column) -> Column:
    return flag(total >= 100)


def high_aqi_day(aqi: Column) -> Column:
    return flag(aqi > 100)


def extreme_risk_day(risk: Column, aqi: Column) -> Column:
    return flag((risk >= 75) & (aqi > 150))


def daily_impact_tier(count: Column, total: Column) -> Column:
    return (F.when((count >= 5) | (total >= 100), "High")
            .when((count >= 2) | (total >= 50), "Medium")
            .otherwise("Lower"))


def forecast_impact_tier(count: Column, total: Column, risk: Column) -> Column:
    return (F.when((count >= 5) | (total >= 100) | (risk >= 75), "High")
            .when((count >= 2) | (total >= 50) | (risk >= 50), "Medium")
            .otherwise("Low"))


def area_incident_impact_score(count: Column, total: Column) -> Column:
    """``min(100, 2*count + min(50, total/10))`` with NULL as 0."""
    n = F.coalesce(count, F.lit(0)).cast("double")
    a = F.coalesce(total, F.lit(0.0))
    return F.least(F.lit(100.0), 2 * n + F.least(F.lit(50.0), a / 10))


def cumulative_high_impact_area(incidents: Column, acres: Column) -> Column:
    return (F.when((incidents >= 100) | (acres >= 5000), "High Impact")
            .when((incidents >= 50) | (acres >= 2000), "Medium Impact")
            .otherwise("Lower Impact"))


def area_impact_level(high_incident_days: Column, high_area_days: Column,
                      high_aqi_days: Column, max_risk: Column) -> Column:
    return (F.when((high_incident_days >= 5) | (high_area_days >= 5) | (max_risk >= 75),
                   "High Impact Area")
            .when((high_incident_days >= 2) | (high_aqi_days >= 3) | (max_risk >= 50),
                  "Medium Impact Area")
            .otherwise("Lower Impact Area"))


def fire_adjusted_aqi(base: Column, count: Column, total: Column, factor: Column) -> Column:
    """``base + (2*count + 0.02*total) * (1 + factor)``; a NULL factor is 0."""
    impact = 2 * count + F.lit(0.02) * total
    return base + impact * (F.lit(1.0) + F.coalesce(factor, F.lit(0.0)))


def snapshot_key(city: Column, date: Column, pollutant: Column | None = None) -> Column:
    """``city-YYYY-MM-DD``, plus ``-<pollutant>`` (``UNKNOWN`` for NULL) when given."""
    parts = [city, F.lit("-"), F.date_format(date, "yyyy-MM-dd")]
    if pollutant is not None:
        parts += [F.lit("-"), F.coalesce(pollutant, F.lit("UNKNOWN"))]
    return F.concat(*parts)

"""Explicit schemas of every stored table and landed payload.

Readers never infer a schema: a changed upstream file fails loudly instead of
silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
DT = T.DateType()
TS = T.TimestampType()


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LOCATIONS = _struct([("city", S), ("lat", D), ("lon", D)])

# The 13 fields of a landed daily AQI file line, in file order.
AQI_FILE_FIELDS = (
    "valid_date", "aqsid", "site_name", "parameter_name", "reporting_units", "value",
    "averaging_period", "data_source", "aqi", "aqi_category", "latitude", "longitude",
    "full_aqsid",
)
AQI_FILE_LINE = _struct([(name, S) for name in AQI_FILE_FIELDS])
AQI_FILE_LINES = _struct([("source_file", S)] + [(name, S) for name in AQI_FILE_FIELDS])

AQI_OBSERVATION_PAYLOADS = _struct(
    [("fetch_id", L), ("city", S), ("fetched_at", TS), ("body", S)]
)
# The observation fields the jobs use; other JSON fields are ignored.
AQI_OBSERVATION_ARRAY = T.ArrayType(
    _struct([("DateObserved", S), ("ParameterName", S), ("AQI", D)])
)

# Daily weather measures as named in the payload, and as stored.
WEATHER_MEASURES = (
    ("temperature_2m_max", "temp_max"),
    ("temperature_2m_mean", "temp_mean"),
    ("temperature_2m_min", "temp_min"),
    ("apparent_temperature_max", "apparent_temp_max"),
    ("apparent_temperature_mean", "apparent_temp_mean"),
    ("apparent_temperature_min", "apparent_temp_min"),
    ("precipitation_sum", "precipitation_sum"),
    ("rain_sum", "rain_sum"),
    ("precipitation_hours", "precipitation_hours"),
    ("precipitation_probability_max", "precipitation_probability_max"),
    ("precipitation_probability_mean", "precipitation_probability_mean"),
    ("precipitation_probability_min", "precipitation_probability_min"),
    ("weather_code", "weather_code"),
    ("wind_speed_10m_max", "wind_speed_10m_max"),
    ("wind_direction_10m_dominant", "wind_direction_10m_dominant"),
    ("uv_index_max", "uv_index_max"),
    ("uv_index_clear_sky_max", "uv_index_clear_sky_max"),
)
WEATHER_DAILY = _struct(
    [("time", T.ArrayType(S))] + [(src, T.ArrayType(D)) for src, _ in WEATHER_MEASURES]
)
WEATHER_PAYLOADS = _struct(
    [("fetch_id", L), ("city", S), ("fetched_at", TS), ("latitude", D), ("longitude", D),
     ("daily", WEATHER_DAILY)]
)

FIRE_HISTORY_ATTRIBUTES = _struct(
    [("IRWINID", S), ("INCIDENT", S), ("GIS_ACRES", D), ("DATE_CUR", S),
     ("FIRE_YEAR_INT", I), ("AGENCY", S), ("SOURCE", S)]
)
EXTENT = _struct([("xmin", D), ("ymin", D), ("xmax", D), ("ymax", D)])
FIRE_HISTORY_PAGES = _struct(
    [("page_id", L), ("fetched_at", TS), ("exceeded_transfer_limit", B),
     ("features", T.ArrayType(_struct([("attributes", FIRE_HISTORY_ATTRIBUTES),
                                       ("extent", EXTENT)])))]
)

FIRE_CURRENT_ATTRIBUTES = _struct(
    [("attr_IncidentName", S), ("poly_IncidentName", S), ("attr_CalculatedAcres", D),
     ("attr_FireDiscoveryDateTime", L), ("attr_POOResponsibleAgency", S),
     ("attr_FireBehaviorGeneral", S), ("attr_IncidentTypeCategory", S)]
)
FIRE_CURRENT_PAGES = _struct(
    [("fetch_id", L), ("city", S), ("fetch_date", DT), ("fetched_at", TS), ("page_no", I),
     ("error", S), ("exceeded_transfer_limit", B),
     ("features", T.ArrayType(_struct([("attributes", FIRE_CURRENT_ATTRIBUTES)])))]
)

WEATHER_COLUMNS = (
    ["latitude", "longitude", "date"]
    + [dst for _, dst in WEATHER_MEASURES]
    + ["city"]
)
WEATHER_DAYS = _struct(
    [("latitude", D), ("longitude", D), ("date", DT)]
    + [(dst, S if dst == "weather_code" else D) for _, dst in WEATHER_MEASURES]
    + [("city", S)]
)
WEATHER_KEY = ("latitude", "longitude", "date", "city")

AQI_DAYS = _struct(
    [("date", DT), ("city", S), ("site_name", S), ("parameter", S), ("aqi", D),
     ("latitude", D), ("longitude", D), ("distance_km", D), ("aqsid", S)]
)

FIRE_DAYS = _struct(
    [("date", DT), ("city", S), ("incident_count", L), ("total_acres", D), ("avg_acres", D),
     ("max_acres", D), ("most_common_incident", S), ("most_common_agency", S),
     ("most_common_source", S)]
)
FIRE_KEY = ("date", "city")

FIRE_FORECAST = _struct(
    [("date", DT), ("city", S), ("incident_count", D), ("total_acres", D), ("avg_acres", D),
     ("max_acres", D), ("most_common_incident", S), ("most_common_agency", S),
     ("most_common_source", S), ("is_forecast", B), ("horizon_day", I),
     ("forecast_generated_at", DT)]
)

AQI_FORECAST = _struct(
    [("date", DT), ("city", S), ("aqi", D), ("parameter", S), ("is_forecast", B),
     ("forecast_generated_at", DT)]
)

# Schemas of the stored tables by name.
SITE_REGISTER_RUNS = _struct([
    ("row_id", L), ("run_ts", TS), ("site_id", S), ("site_name", S), ("parameter", S),
    ("status", S), ("updated_at", TS)])

TABLES = {
    "site_register_runs": SITE_REGISTER_RUNS,
    "locations": LOCATIONS,
    "aqi_file_lines": AQI_FILE_LINES,
    "aqi_observation_payloads": AQI_OBSERVATION_PAYLOADS,
    "weather_payloads": WEATHER_PAYLOADS,
    # As weather_payloads, as a faulty delivery left them.
    "weather_redeliveries": WEATHER_PAYLOADS,
    "fire_history_pages": FIRE_HISTORY_PAGES,
    "fire_current_pages": FIRE_CURRENT_PAGES,
    "weather_days": WEATHER_DAYS,
    "aqi_days": AQI_DAYS,
    "fire_days": FIRE_DAYS,
    "fire_forecast_runs": FIRE_FORECAST,
    "aqi_forecast_runs": AQI_FORECAST,
}

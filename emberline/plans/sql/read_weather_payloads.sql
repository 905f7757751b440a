-- Weather payloads transposed to one row per fetch and day with the city's coordinates.
WITH flat AS (
  SELECT p.fetch_id, p.fetched_at, p.city, try_strptime(p.t, '%Y-%m-%d')::DATE AS date, l.lat AS latitude, l.lon AS longitude,
    list_extract(p.daily.temperature_2m_max, p.i + 1) AS temp_max,
    list_extract(p.daily.temperature_2m_mean, p.i + 1) AS temp_mean,
    list_extract(p.daily.temperature_2m_min, p.i + 1) AS temp_min,
    list_extract(p.daily.apparent_temperature_max, p.i + 1) AS apparent_temp_max,
    list_extract(p.daily.apparent_temperature_mean, p.i + 1) AS apparent_temp_mean,
    list_extract(p.daily.apparent_temperature_min, p.i + 1) AS apparent_temp_min,
    list_extract(p.daily.precipitation_sum, p.i + 1) AS precipitation_sum,
    list_extract(p.daily.rain_sum, p.i + 1) AS rain_sum,
    list_extract(p.daily.precipitation_hours, p.i + 1) AS precipitation_hours,
    list_extract(p.daily.precipitation_probability_max, p.i + 1) AS precipitation_probability_max,
    list_extract(p.daily.precipitation_probability_mean, p.i + 1) AS precipitation_probability_mean,
    list_extract(p.daily.precipitation_probability_min, p.i + 1) AS precipitation_probability_min,
    CAST(TRY_CAST(trunc(list_extract(p.daily.weather_code, p.i + 1)) AS BIGINT) AS VARCHAR) AS weather_code,
    list_extract(p.daily.wind_speed_10m_max, p.i + 1) AS wind_speed_10m_max,
    list_extract(p.daily.wind_direction_10m_dominant, p.i + 1) AS wind_direction_10m_dominant,
    list_extract(p.daily.uv_index_max, p.i + 1) AS uv_index_max,
    list_extract(p.daily.uv_index_clear_sky_max, p.i + 1) AS uv_index_clear_sky_max
  FROM (SELECT fetch_id, fetched_at, city, daily, (generate_subscripts(daily.time, 1) - 1) AS i, unnest(daily.time) AS t
        FROM weather_payloads WHERE daily.time IS NOT NULL) p
  JOIN locations l ON l.city = p.city
  WHERE try_strptime(p.t, '%Y-%m-%d') IS NOT NULL
)
SELECT fetch_id, fetched_at, city, date, latitude, longitude, temp_max, temp_mean, temp_min, apparent_temp_max, apparent_temp_mean, apparent_temp_min, precipitation_sum, rain_sum, precipitation_hours, precipitation_probability_max, precipitation_probability_mean, precipitation_probability_min, weather_code, wind_speed_10m_max, wind_direction_10m_dominant, uv_index_max, uv_index_clear_sky_max FROM flat

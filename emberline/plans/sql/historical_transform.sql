-- Usable weather days with AQI groups and fire totals, and derived day features.
WITH w AS (
  SELECT * FROM weather_days WHERE temp_mean IS NOT NULL AND precipitation_sum IS NOT NULL
), a AS (
  SELECT city, date, site_name, parameter, avg(aqi) AS avg_aqi,
    CASE WHEN avg(aqi) <= 50 THEN 'Good' WHEN avg(aqi) <= 100 THEN 'Moderate'
         WHEN avg(aqi) <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN avg(aqi) <= 200 THEN 'Unhealthy'
         WHEN avg(aqi) <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS aqi_label
  FROM aqi_days GROUP BY city, date, site_name, parameter
), f AS (
  SELECT *, CASE WHEN incident_count IS NULL THEN NULL ELSE least(100, 2 * incident_count
       + CASE WHEN total_acres > 50 THEN 20 ELSE 0 END + CASE WHEN max_acres > 20 THEN 10 ELSE 0 END) END::BIGINT AS wildfire_risk_score
  FROM fire_days
)
SELECT w.city, w.date, w.latitude, w.longitude, year(w.date)::INTEGER AS year, month(w.date)::INTEGER AS month,
  day(w.date)::INTEGER AS day, w.temp_max, w.temp_mean, w.temp_min, w.apparent_temp_max, w.apparent_temp_mean,
  w.apparent_temp_min, w.precipitation_sum, w.rain_sum, w.precipitation_hours, w.precipitation_probability_max,
  w.precipitation_probability_mean, w.precipitation_probability_min, w.weather_code, w.uv_index_max,
  w.uv_index_clear_sky_max, w.wind_speed_10m_max,
  CASE WHEN month(w.date) IN (12, 1, 2) THEN 'Winter' WHEN month(w.date) IN (3, 4, 5) THEN 'Spring'
       WHEN month(w.date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
  CASE WHEN w.precipitation_sum > 0 THEN 1 ELSE 0 END::INTEGER AS is_rainy_day,
  CASE WHEN w.precipitation_sum >= 10 THEN 1 ELSE 0 END::INTEGER AS is_heavy_rain_day,
  CASE WHEN w.wind_speed_10m_max IS NULL THEN NULL ELSE
    least(100.0, greatest(0.0, 100.0 - 3 * greatest(0.0, w.temp_mean - 25) - 3 * greatest(0.0, 15 - w.temp_mean)
      - 0.5 * w.wind_speed_10m_max - CASE WHEN w.precipitation_sum > 0 THEN 10.0 ELSE 0.0 END)) END AS comfort_score,
  a.avg_aqi, a.site_name, a.parameter, a.aqi_label,
  f.incident_count, f.total_acres, f.avg_acres, f.max_acres, f.most_common_incident, f.most_common_agency,
  f.most_common_source, f.wildfire_risk_score,
  CASE WHEN w.precipitation_sum >= 10 THEN 'Heavy Rain' WHEN w.precipitation_sum > 0 THEN 'Rain'
       WHEN w.uv_index_clear_sky_max >= 7 THEN 'Sunny' ELSE 'Clear Skies' END AS weather_type
FROM w LEFT JOIN a ON w.city = a.city AND w.date = a.date
LEFT JOIN f ON w.city = f.city AND w.date = f.date

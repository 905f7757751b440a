-- Calendar parts, season, flags, comfort score and weather type of every weather day.
SELECT city, date, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
  day(date)::INTEGER AS day, dayofyear(date)::INTEGER AS day_of_year,
  CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' WHEN month(date) IN (3, 4, 5) THEN 'Spring'
       WHEN month(date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
  CASE WHEN precipitation_sum > 0 THEN 1 ELSE 0 END::INTEGER AS is_rainy_day,
  CASE WHEN precipitation_sum >= 10 THEN 1 ELSE 0 END::INTEGER AS is_heavy_rain_day,
  CASE WHEN uv_index_max >= 6 THEN 1 ELSE 0 END::INTEGER AS abnormal_day_uv,
  CASE WHEN uv_index_max >= 8 THEN 1 ELSE 0 END::INTEGER AS high_uv_day,
  CASE WHEN temp_max >= 32 THEN 1 ELSE 0 END::INTEGER AS abnormal_day_temp_max,
  CASE WHEN temp_max >= 35 THEN 1 ELSE 0 END::INTEGER AS heat_wave_day,
  CASE WHEN wind_speed_10m_max >= 30 THEN 1 ELSE 0 END::INTEGER AS abnormal_day_wind,
  CASE WHEN wind_speed_10m_max >= 40 THEN 1 ELSE 0 END::INTEGER AS high_wind_day,
  CASE WHEN temp_mean IS NULL OR wind_speed_10m_max IS NULL THEN NULL ELSE
    least(100.0, greatest(0.0, 100.0 - 3 * greatest(0.0, temp_mean - 25) - 3 * greatest(0.0, 15 - temp_mean)
      - 0.5 * wind_speed_10m_max - CASE WHEN precipitation_sum > 0 THEN 10.0 ELSE 0.0 END)) END AS comfort_score,
  CASE WHEN precipitation_sum >= 10 THEN 'Heavy Rain' WHEN precipitation_sum > 0 THEN 'Rain'
       WHEN uv_index_clear_sky_max >= 7 THEN 'Sunny' ELSE 'Clear Skies' END AS weather_type
FROM weather_days

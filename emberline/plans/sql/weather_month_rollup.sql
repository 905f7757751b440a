-- Per city and calendar month: weather rows and rainy, heavy-rain, heat-wave, high-wind and
-- high-UV day counts, mean comfort score and total precipitation.
SELECT city, year(date)::INTEGER AS year, month(date)::INTEGER AS month, count(*)::BIGINT AS rows,
  sum(CASE WHEN precipitation_sum > 0 THEN 1 ELSE 0 END)::BIGINT AS rainy_days,
  sum(CASE WHEN precipitation_sum >= 10 THEN 1 ELSE 0 END)::BIGINT AS heavy_rain_days,
  sum(CASE WHEN temp_max >= 35 THEN 1 ELSE 0 END)::BIGINT AS heat_wave_days,
  sum(CASE WHEN wind_speed_10m_max >= 40 THEN 1 ELSE 0 END)::BIGINT AS high_wind_days,
  sum(CASE WHEN uv_index_max >= 8 THEN 1 ELSE 0 END)::BIGINT AS high_uv_days,
  avg(CASE WHEN temp_mean IS NULL OR wind_speed_10m_max IS NULL THEN NULL ELSE
    least(100.0, greatest(0.0, 100.0 - 3 * greatest(0.0, temp_mean - 25) - 3 * greatest(0.0, 15 - temp_mean)
      - 0.5 * wind_speed_10m_max - CASE WHEN precipitation_sum > 0 THEN 10.0 ELSE 0.0 END)) END) AS mean_comfort_score,
  sum(precipitation_sum) AS total_precipitation
FROM weather_days GROUP BY city, year(date), month(date)

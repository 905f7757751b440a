-- Mean AQI per city over the forecast history (weather fan-out included).
WITH h AS (
  SELECT a.city, a.aqi FROM aqi_days a LEFT JOIN weather_days w ON a.date = w.date AND a.city = w.city
  WHERE a.aqi IS NOT NULL AND a.date >= DATE '2021-07-01'
)
SELECT city, count(*)::BIGINT AS history_rows, avg(aqi) AS base_aqi FROM h GROUP BY city

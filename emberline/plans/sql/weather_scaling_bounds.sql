-- Fill value (mean) and bounds of each weather input over the forecast history.
WITH h AS (
  SELECT w.wind_speed_10m_max, w.temp_mean, w.precipitation_sum
  FROM aqi_days a LEFT JOIN weather_days w ON a.date = w.date AND a.city = w.city
  WHERE a.aqi IS NOT NULL AND a.date >= DATE '2021-07-01'
), cols AS (
  SELECT 'wind_speed_10m_max' AS column_name, wind_speed_10m_max AS x FROM h
  UNION ALL SELECT 'temp_mean', temp_mean FROM h
  UNION ALL SELECT 'precipitation_sum', precipitation_sum FROM h
), s AS (
  SELECT column_name, avg(x) AS fill_value FROM cols GROUP BY column_name
)
SELECT c.column_name, s.fill_value,
       min(coalesce(c.x, s.fill_value)) AS min_value, max(coalesce(c.x, s.fill_value)) AS max_value,
       (s.fill_value IS NULL OR min(coalesce(c.x, s.fill_value)) = max(coalesce(c.x, s.fill_value))) AS degenerate
FROM cols c JOIN s USING (column_name) GROUP BY c.column_name, s.fill_value

-- Per city, the trimmed pollutant with the highest mean AQI; smallest name on a tie.
WITH h AS (
  SELECT a.city, a.parameter, a.aqi FROM aqi_days a
  LEFT JOIN weather_days w ON a.date = w.date AND a.city = w.city
  WHERE a.aqi IS NOT NULL AND a.date >= DATE '2021-07-01'
), m AS (
  SELECT city, regexp_replace(parameter, '^\s+|\s+$', '', 'g') AS p, avg(aqi) AS mean_aqi
  FROM h WHERE parameter IS NOT NULL GROUP BY ALL
), b AS (
  SELECT city, arg_min(p, (-mean_aqi, p)) AS parameter, arg_min(mean_aqi, (-mean_aqi, p)) AS mean_aqi
  FROM m GROUP BY city
)
SELECT c.city, b.parameter, b.mean_aqi FROM (SELECT DISTINCT city FROM h) c LEFT JOIN b USING (city)

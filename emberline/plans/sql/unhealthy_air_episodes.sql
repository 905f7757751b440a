-- Stretches of days above an AQI of 100, found from each day's neighbours, and their fires.
WITH d AS (
  SELECT city, date, max(aqi) AS aqi FROM aqi_days
  WHERE aqi IS NOT NULL AND NOT isnan(aqi) AND date IS NOT NULL GROUP BY city, date HAVING max(aqi) > 100
), starts AS (
  SELECT city, date AS start_date FROM d
  WHERE NOT EXISTS (SELECT 1 FROM d b WHERE b.city = d.city AND b.date = d.date - 1)
), ends AS (
  SELECT city, date AS end_date FROM d
  WHERE NOT EXISTS (SELECT 1 FROM d n WHERE n.city = d.city AND n.date = d.date + 1)
), e AS (
  SELECT s.city, start_date, min(end_date) AS end_date
  FROM starts s JOIN ends n ON s.city = n.city AND end_date >= start_date GROUP BY s.city, start_date
)
SELECT e.city, start_date, end_date, (end_date - start_date + 1)::BIGINT AS days,
  (SELECT max(aqi) FROM d WHERE d.city = e.city AND d.date BETWEEN start_date AND end_date) AS peak_aqi,
  (SELECT arg_max(date, (aqi, -epoch(date))) FROM d WHERE d.city = e.city AND d.date BETWEEN start_date AND end_date) AS peak_date,
  (SELECT avg(aqi) FROM d WHERE d.city = e.city AND d.date BETWEEN start_date AND end_date) AS mean_aqi,
  coalesce((SELECT sum(incident_count) FROM fire_days f WHERE f.city = e.city AND f.date BETWEEN start_date AND end_date), 0)::BIGINT AS incident_count,
  coalesce((SELECT sum(total_acres) FROM fire_days f WHERE f.city = e.city AND f.date BETWEEN start_date AND end_date), 0.0) AS total_acres
FROM e

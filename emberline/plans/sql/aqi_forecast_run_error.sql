-- Error of each stored AQI forecast run against the landed daily AQI (highest pollutant).
WITH f AS (
  SELECT city, forecast_generated_at, date, max(aqi) AS f_aqi FROM aqi_forecast_runs
  WHERE aqi IS NOT NULL GROUP BY ALL
), a AS (
  SELECT city, date, max(aqi) AS a_aqi FROM aqi_days WHERE aqi IS NOT NULL GROUP BY ALL
)
SELECT f.city, f.forecast_generated_at, count(*)::BIGINT AS days, avg(abs(f_aqi - a_aqi)) AS mae_aqi,
  avg(f_aqi - a_aqi) AS bias_aqi
FROM f JOIN a ON f.city = a.city AND f.date = a.date GROUP BY f.city, f.forecast_generated_at

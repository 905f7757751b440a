-- Error of each stored fire forecast run on the days whose actuals have landed.
WITH f AS (
  SELECT city, forecast_generated_at, date, avg(coalesce(incident_count, 0.0)) AS f_ic,
    avg(coalesce(total_acres, 0.0)) AS f_ta
  FROM (SELECT DISTINCT * FROM fire_forecast_runs) GROUP BY ALL
), a AS (
  SELECT city, date, avg(coalesce(incident_count::DOUBLE, 0.0)) AS a_ic, avg(coalesce(total_acres, 0.0)) AS a_ta
  FROM fire_days GROUP BY ALL
)
SELECT f.city, f.forecast_generated_at, count(*)::BIGINT AS days, avg(abs(f_ic - a_ic)) AS mae_incident_count,
  avg(abs(f_ta - a_ta)) AS mae_total_acres, avg(f_ta - a_ta) AS bias_total_acres
FROM f JOIN a ON f.city = a.city AND f.date = a.date GROUP BY f.city, f.forecast_generated_at

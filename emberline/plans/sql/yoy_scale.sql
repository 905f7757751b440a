-- Year-over-year activity scale per city.
WITH runs AS (SELECT DATE '2026-07-01' AS t),
r AS (
  SELECT runs.t, f.city, f.date, coalesce(incident_count::DOUBLE, 0.0) AS incident_count, coalesce(total_acres::DOUBLE, 0.0) AS total_acres
  FROM fire_days f CROSS JOIN runs 
), cities AS (SELECT DISTINCT t, city FROM r),
h AS (SELECT * FROM r),
mp AS (
  SELECT t, city, month(date) AS month,
    avg(incident_count) AS month_incident_count,
    avg(total_acres) AS month_total_acres,
    avg(CASE WHEN year(date) = year(t) - 1 THEN incident_count END) AS prev_incident_count,
    avg(CASE WHEN year(date) = year(t) - 1 THEN total_acres END) AS prev_total_acres
  FROM h GROUP BY ALL
), op AS (
  SELECT t, city,
    avg(incident_count) AS overall_incident_count,
    avg(total_acres) AS overall_total_acres,
    coalesce(avg(CASE WHEN date > t - 90 AND date <= t THEN incident_count END), 0.0) AS cur_incident_count,
    coalesce(avg(CASE WHEN date > t - 90 AND date <= t THEN total_acres END), 0.0) AS cur_total_acres,
    coalesce(avg(CASE WHEN date > CAST(t - INTERVAL 12 MONTH AS DATE) - 90 AND date <= CAST(t - INTERVAL 12 MONTH AS DATE) THEN incident_count END), 0.0) AS prevwin_incident_count,
    coalesce(avg(CASE WHEN date > CAST(t - INTERVAL 12 MONTH AS DATE) - 90 AND date <= CAST(t - INTERVAL 12 MONTH AS DATE) THEN total_acres END), 0.0) AS prevwin_total_acres
  FROM h GROUP BY ALL
), dp AS (
  SELECT h.t, h.city, dayofyear(h.date) AS day_of_year,
    avg(h.incident_count) AS doy_incident_count,
    avg(h.total_acres) AS doy_total_acres,
    avg(CASE WHEN mp.month_incident_count <= 1e-9 THEN 1.0 ELSE h.incident_count / mp.month_incident_count END) AS rel_incident_count,
    avg(CASE WHEN mp.month_total_acres <= 1e-9 THEN 1.0 ELSE h.total_acres / mp.month_total_acres END) AS rel_total_acres
  FROM h JOIN mp ON h.t = mp.t AND h.city = mp.city AND month(h.date) = mp.month
  GROUP BY ALL
)
SELECT city, cur_incident_count, prevwin_incident_count AS prev_incident_count, CASE WHEN prevwin_incident_count > 1e-6 THEN least(greatest(cur_incident_count / prevwin_incident_count, 0.5), 1.5) WHEN cur_incident_count > 0 THEN 1.15 ELSE 1.0 END AS scale_incident_count, cur_total_acres, prevwin_total_acres AS prev_total_acres, CASE WHEN prevwin_total_acres > 1e-6 THEN least(greatest(cur_total_acres / prevwin_total_acres, 0.5), 1.5) WHEN cur_total_acres > 0 THEN 1.15 ELSE 1.0 END AS scale_total_acres FROM op

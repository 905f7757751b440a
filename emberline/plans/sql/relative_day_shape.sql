-- Day-of-year fire means and mean ratios to the month mean, per city.
WITH runs AS (SELECT DATE '2026-07-01' AS t),
r AS (
  SELECT runs.t, f.city, f.date, coalesce(incident_count::DOUBLE, 0.0) AS incident_count, coalesce(total_acres::DOUBLE, 0.0) AS total_acres, coalesce(avg_acres::DOUBLE, 0.0) AS avg_acres, coalesce(max_acres::DOUBLE, 0.0) AS max_acres
  FROM fire_days f CROSS JOIN runs 
), cities AS (SELECT DISTINCT t, city FROM r),
h AS (SELECT * FROM r WHERE date BETWEEN t - 1460 AND t),
mp AS (
  SELECT t, city, month(date) AS month,
    avg(incident_count) AS month_incident_count,
    avg(total_acres) AS month_total_acres,
    avg(avg_acres) AS month_avg_acres,
    avg(max_acres) AS month_max_acres,
    avg(CASE WHEN year(date) = year(t) - 1 THEN incident_count END) AS prev_incident_count,
    avg(CASE WHEN year(date) = year(t) - 1 THEN total_acres END) AS prev_total_acres,
    avg(CASE WHEN year(date) = year(t) - 1 THEN avg_acres END) AS prev_avg_acres,
    avg(CASE WHEN year(date) = year(t) - 1 THEN max_acres END) AS prev_max_acres
  FROM h GROUP BY ALL
), op AS (
  SELECT t, city,
    avg(incident_count) AS overall_incident_count,
    avg(total_acres) AS overall_total_acres,
    avg(avg_acres) AS overall_avg_acres,
    avg(max_acres) AS overall_max_acres,
    coalesce(avg(CASE WHEN date > t - 90 AND date <= t THEN incident_count END), 0.0) AS cur_incident_count,
    coalesce(avg(CASE WHEN date > t - 90 AND date <= t THEN total_acres END), 0.0) AS cur_total_acres,
    coalesce(avg(CASE WHEN date > t - 90 AND date <= t THEN avg_acres END), 0.0) AS cur_avg_acres,
    coalesce(avg(CASE WHEN date > t - 90 AND date <= t THEN max_acres END), 0.0) AS cur_max_acres,
    coalesce(avg(CASE WHEN date > CAST(t - INTERVAL 12 MONTH AS DATE) - 90 AND date <= CAST(t - INTERVAL 12 MONTH AS DATE) THEN incident_count END), 0.0) AS prevwin_incident_count,
    coalesce(avg(CASE WHEN date > CAST(t - INTERVAL 12 MONTH AS DATE) - 90 AND date <= CAST(t - INTERVAL 12 MONTH AS DATE) THEN total_acres END), 0.0) AS prevwin_total_acres,
    coalesce(avg(CASE WHEN date > CAST(t - INTERVAL 12 MONTH AS DATE) - 90 AND date <= CAST(t - INTERVAL 12 MONTH AS DATE) THEN avg_acres END), 0.0) AS prevwin_avg_acres,
    coalesce(avg(CASE WHEN date > CAST(t - INTERVAL 12 MONTH AS DATE) - 90 AND date <= CAST(t - INTERVAL 12 MONTH AS DATE) THEN max_acres END), 0.0) AS prevwin_max_acres
  FROM h GROUP BY ALL
), dp AS (
  SELECT h.t, h.city, dayofyear(h.date) AS day_of_year,
    avg(h.incident_count) AS doy_incident_count,
    avg(h.total_acres) AS doy_total_acres,
    avg(h.avg_acres) AS doy_avg_acres,
    avg(h.max_acres) AS doy_max_acres,
    avg(CASE WHEN mp.month_incident_count <= 1e-9 THEN 1.0 ELSE h.incident_count / mp.month_incident_count END) AS rel_incident_count,
    avg(CASE WHEN mp.month_total_acres <= 1e-9 THEN 1.0 ELSE h.total_acres / mp.month_total_acres END) AS rel_total_acres,
    avg(CASE WHEN mp.month_avg_acres <= 1e-9 THEN 1.0 ELSE h.avg_acres / mp.month_avg_acres END) AS rel_avg_acres,
    avg(CASE WHEN mp.month_max_acres <= 1e-9 THEN 1.0 ELSE h.max_acres / mp.month_max_acres END) AS rel_max_acres
  FROM h JOIN mp ON h.t = mp.t AND h.city = mp.city AND month(h.date) = mp.month
  GROUP BY ALL
)
SELECT city, day_of_year::INTEGER AS day_of_year, doy_incident_count, rel_incident_count, doy_total_acres, rel_total_acres, doy_avg_acres, rel_avg_acres, doy_max_acres, rel_max_acres FROM dp

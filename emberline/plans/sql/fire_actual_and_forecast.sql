-- Stored fire actuals followed by the new fire forecast rows.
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
), g AS (
  SELECT c.t, c.city, hd.h AS horizon_day, CAST(c.t + hd.h::INTEGER AS DATE) AS date
  FROM cities c CROSS JOIN (SELECT unnest(range(1, 365 + 1)) AS h) hd
), fc AS (
  SELECT g.t, g.city, g.date, g.horizon_day,
    coalesce(round_even(round(greatest(((0.5::DOUBLE * coalesce(dp.doy_incident_count, (0.55::DOUBLE * coalesce(mp.prev_incident_count, coalesce(mp.month_incident_count, op.overall_incident_count)) + 0.45::DOUBLE * coalesce(mp.month_incident_count, op.overall_incident_count))) + 0.5::DOUBLE * least(greatest(coalesce(dp.rel_incident_count, 1.0), 0.25), 4.0) * (0.55::DOUBLE * coalesce(mp.prev_incident_count, coalesce(mp.month_incident_count, op.overall_incident_count)) + 0.45::DOUBLE * coalesce(mp.month_incident_count, op.overall_incident_count))) * (CASE WHEN coalesce(op.prevwin_incident_count, 0.0) > 1e-6 THEN least(greatest(coalesce(op.cur_incident_count, 0.0) / coalesce(op.prevwin_incident_count, 0.0), 0.5), 1.5) WHEN coalesce(op.cur_incident_count, 0.0) > 0 THEN 1.15 ELSE 1.0 END)), 0.0) * 1000.0, 9), 0) / 1000.0, 0.0) AS incident_count,
    coalesce(round_even(round(greatest(((0.5::DOUBLE * coalesce(dp.doy_total_acres, (0.55::DOUBLE * coalesce(mp.prev_total_acres, coalesce(mp.month_total_acres, op.overall_total_acres)) + 0.45::DOUBLE * coalesce(mp.month_total_acres, op.overall_total_acres))) + 0.5::DOUBLE * least(greatest(coalesce(dp.rel_total_acres, 1.0), 0.25), 4.0) * (0.55::DOUBLE * coalesce(mp.prev_total_acres, coalesce(mp.month_total_acres, op.overall_total_acres)) + 0.45::DOUBLE * coalesce(mp.month_total_acres, op.overall_total_acres))) * (CASE WHEN coalesce(op.prevwin_total_acres, 0.0) > 1e-6 THEN least(greatest(coalesce(op.cur_total_acres, 0.0) / coalesce(op.prevwin_total_acres, 0.0), 0.5), 1.5) WHEN coalesce(op.cur_total_acres, 0.0) > 0 THEN 1.15 ELSE 1.0 END)), 0.0) * 1000.0, 9), 0) / 1000.0, 0.0) AS total_acres,
    coalesce(round_even(round(greatest(((0.5::DOUBLE * coalesce(dp.doy_avg_acres, (0.55::DOUBLE * coalesce(mp.prev_avg_acres, coalesce(mp.month_avg_acres, op.overall_avg_acres)) + 0.45::DOUBLE * coalesce(mp.month_avg_acres, op.overall_avg_acres))) + 0.5::DOUBLE * least(greatest(coalesce(dp.rel_avg_acres, 1.0), 0.25), 4.0) * (0.55::DOUBLE * coalesce(mp.prev_avg_acres, coalesce(mp.month_avg_acres, op.overall_avg_acres)) + 0.45::DOUBLE * coalesce(mp.month_avg_acres, op.overall_avg_acres))) * (CASE WHEN coalesce(op.prevwin_avg_acres, 0.0) > 1e-6 THEN least(greatest(coalesce(op.cur_avg_acres, 0.0) / coalesce(op.prevwin_avg_acres, 0.0), 0.5), 1.5) WHEN coalesce(op.cur_avg_acres, 0.0) > 0 THEN 1.15 ELSE 1.0 END)), 0.0) * 1000.0, 9), 0) / 1000.0, 0.0) AS avg_acres,
    coalesce(round_even(round(greatest(((0.5::DOUBLE * coalesce(dp.doy_max_acres, (0.55::DOUBLE * coalesce(mp.prev_max_acres, coalesce(mp.month_max_acres, op.overall_max_acres)) + 0.45::DOUBLE * coalesce(mp.month_max_acres, op.overall_max_acres))) + 0.5::DOUBLE * least(greatest(coalesce(dp.rel_max_acres, 1.0), 0.25), 4.0) * (0.55::DOUBLE * coalesce(mp.prev_max_acres, coalesce(mp.month_max_acres, op.overall_max_acres)) + 0.45::DOUBLE * coalesce(mp.month_max_acres, op.overall_max_acres))) * (CASE WHEN coalesce(op.prevwin_max_acres, 0.0) > 1e-6 THEN least(greatest(coalesce(op.cur_max_acres, 0.0) / coalesce(op.prevwin_max_acres, 0.0), 0.5), 1.5) WHEN coalesce(op.cur_max_acres, 0.0) > 0 THEN 1.15 ELSE 1.0 END)), 0.0) * 1000.0, 9), 0) / 1000.0, 0.0) AS max_acres
  FROM g
  LEFT JOIN op ON g.t = op.t AND g.city = op.city
  LEFT JOIN mp ON g.t = mp.t AND g.city = mp.city AND month(g.date) = mp.month
  LEFT JOIN dp ON g.t = dp.t AND g.city = dp.city AND dayofyear(g.date) = dp.day_of_year
), mv AS (
  SELECT city, month(date) AS month, 'i' AS k, most_common_incident AS val FROM fire_days
  UNION ALL SELECT city, month(date), 'a', most_common_agency FROM fire_days
  UNION ALL SELECT city, month(date), 's', most_common_source FROM fire_days
), mm AS (
  SELECT city, month, k, arg_min(val, (-n, val)) AS val FROM (
    SELECT city, month, k, val, count(*) AS n FROM mv WHERE val IS NOT NULL GROUP BY ALL) GROUP BY ALL
), ma AS (
  SELECT city, k, arg_min(val, (-n, val)) AS val FROM (
    SELECT city, k, val, count(*) AS n FROM mv WHERE val IS NOT NULL GROUP BY ALL) GROUP BY ALL
), seen AS (SELECT DISTINCT city, month(date) AS month FROM fire_days)
SELECT date, city, incident_count::DOUBLE AS incident_count, total_acres, avg_acres, max_acres,
  most_common_incident, most_common_agency, most_common_source, false AS is_forecast, 0 AS horizon_day,
  NULL::DATE AS forecast_generated_at FROM fire_days
UNION ALL
SELECT fc.date, fc.city, fc.incident_count, fc.total_acres, fc.avg_acres, fc.max_acres,
  CASE WHEN seen.month IS NOT NULL THEN (SELECT val FROM mm WHERE mm.city = fc.city AND mm.month = month(fc.date) AND mm.k = 'i') ELSE (SELECT val FROM ma WHERE ma.city = fc.city AND ma.k = 'i') END AS most_common_incident,
  CASE WHEN seen.month IS NOT NULL THEN (SELECT val FROM mm WHERE mm.city = fc.city AND mm.month = month(fc.date) AND mm.k = 'a') ELSE (SELECT val FROM ma WHERE ma.city = fc.city AND ma.k = 'a') END AS most_common_agency,
  CASE WHEN seen.month IS NOT NULL THEN (SELECT val FROM mm WHERE mm.city = fc.city AND mm.month = month(fc.date) AND mm.k = 's') ELSE (SELECT val FROM ma WHERE ma.city = fc.city AND ma.k = 's') END AS most_common_source,
  true AS is_forecast, fc.horizon_day::INTEGER AS horizon_day, fc.t AS forecast_generated_at
FROM fc LEFT JOIN seen ON seen.city = fc.city AND seen.month = month(fc.date)

-- Forecast error at twelve monthly cutoffs over the next 30 days.
WITH runs AS (SELECT unnest([DATE '2025-06-01', DATE '2025-07-01', DATE '2025-08-01', DATE '2025-09-01', DATE '2025-10-01', DATE '2025-11-01', DATE '2025-12-01', DATE '2026-01-01', DATE '2026-02-01', DATE '2026-03-01', DATE '2026-04-01', DATE '2026-05-01']) AS t),
r AS (
  SELECT runs.t, f.city, f.date, coalesce(incident_count::DOUBLE, 0.0) AS incident_count, coalesce(total_acres::DOUBLE, 0.0) AS total_acres
  FROM fire_days f CROSS JOIN runs WHERE f.date <= runs.t
), cities AS (SELECT DISTINCT t, city FROM r),
h AS (SELECT * FROM r WHERE date BETWEEN t - 1460 AND t),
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
), g AS (
  SELECT c.t, c.city, hd.h AS horizon_day, CAST(c.t + hd.h::INTEGER AS DATE) AS date
  FROM cities c CROSS JOIN (SELECT unnest(range(1, 30 + 1)) AS h) hd
), fc AS (
  SELECT g.t, g.city, g.date, g.horizon_day,
    coalesce(round_even(round(greatest(((0.5::DOUBLE * coalesce(dp.doy_incident_count, (0.55::DOUBLE * coalesce(mp.prev_incident_count, coalesce(mp.month_incident_count, op.overall_incident_count)) + 0.45::DOUBLE * coalesce(mp.month_incident_count, op.overall_incident_count))) + 0.5::DOUBLE * least(greatest(coalesce(dp.rel_incident_count, 1.0), 0.25), 4.0) * (0.55::DOUBLE * coalesce(mp.prev_incident_count, coalesce(mp.month_incident_count, op.overall_incident_count)) + 0.45::DOUBLE * coalesce(mp.month_incident_count, op.overall_incident_count))) * (CASE WHEN coalesce(op.prevwin_incident_count, 0.0) > 1e-6 THEN least(greatest(coalesce(op.cur_incident_count, 0.0) / coalesce(op.prevwin_incident_count, 0.0), 0.5), 1.5) WHEN coalesce(op.cur_incident_count, 0.0) > 0 THEN 1.15 ELSE 1.0 END)), 0.0) * 1000.0, 9), 0) / 1000.0, 0.0) AS incident_count,
    coalesce(round_even(round(greatest(((0.5::DOUBLE * coalesce(dp.doy_total_acres, (0.55::DOUBLE * coalesce(mp.prev_total_acres, coalesce(mp.month_total_acres, op.overall_total_acres)) + 0.45::DOUBLE * coalesce(mp.month_total_acres, op.overall_total_acres))) + 0.5::DOUBLE * least(greatest(coalesce(dp.rel_total_acres, 1.0), 0.25), 4.0) * (0.55::DOUBLE * coalesce(mp.prev_total_acres, coalesce(mp.month_total_acres, op.overall_total_acres)) + 0.45::DOUBLE * coalesce(mp.month_total_acres, op.overall_total_acres))) * (CASE WHEN coalesce(op.prevwin_total_acres, 0.0) > 1e-6 THEN least(greatest(coalesce(op.cur_total_acres, 0.0) / coalesce(op.prevwin_total_acres, 0.0), 0.5), 1.5) WHEN coalesce(op.cur_total_acres, 0.0) > 0 THEN 1.15 ELSE 1.0 END)), 0.0) * 1000.0, 9), 0) / 1000.0, 0.0) AS total_acres
  FROM g
  LEFT JOIN op ON g.t = op.t AND g.city = op.city
  LEFT JOIN mp ON g.t = mp.t AND g.city = mp.city AND month(g.date) = mp.month
  LEFT JOIN dp ON g.t = dp.t AND g.city = dp.city AND dayofyear(g.date) = dp.day_of_year
), act AS (
  SELECT city, date, avg(coalesce(incident_count::DOUBLE, 0.0)) AS a_ic, avg(coalesce(total_acres, 0.0)) AS a_ta
  FROM fire_days GROUP BY ALL
)
SELECT fc.city, fc.t AS cutoff, count(*)::BIGINT AS days, avg(abs(fc.incident_count - act.a_ic)) AS mae_incident_count,
  avg(abs(fc.total_acres - act.a_ta)) AS mae_total_acres
FROM fc JOIN act ON fc.city = act.city AND fc.date = act.date GROUP BY fc.city, fc.t

-- Monthly-mode forecast of each city's incident, agency and source.
WITH g AS (
  SELECT c.city, CAST(DATE '2026-07-01' + hd.h::INTEGER AS DATE) AS date
  FROM (SELECT DISTINCT city FROM fire_days) c CROSS JOIN (SELECT unnest(range(1, 366)) AS h) hd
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
SELECT g.city, g.date,
  CASE WHEN seen.month IS NOT NULL THEN (SELECT val FROM mm WHERE mm.city = g.city AND mm.month = month(g.date) AND mm.k = 'i') ELSE (SELECT val FROM ma WHERE ma.city = g.city AND ma.k = 'i') END AS most_common_incident,
  CASE WHEN seen.month IS NOT NULL THEN (SELECT val FROM mm WHERE mm.city = g.city AND mm.month = month(g.date) AND mm.k = 'a') ELSE (SELECT val FROM ma WHERE ma.city = g.city AND ma.k = 'a') END AS most_common_agency,
  CASE WHEN seen.month IS NOT NULL THEN (SELECT val FROM mm WHERE mm.city = g.city AND mm.month = month(g.date) AND mm.k = 's') ELSE (SELECT val FROM ma WHERE ma.city = g.city AND ma.k = 's') END AS most_common_source
FROM g LEFT JOIN seen ON seen.city = g.city AND seen.month = month(g.date)

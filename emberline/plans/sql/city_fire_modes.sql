-- Most frequent non-NULL value per city and column; the smallest value wins a tie.
WITH v AS (
  SELECT city, 'i' AS k, most_common_incident AS val FROM fire_days
  UNION ALL SELECT city, 'a', most_common_agency FROM fire_days
  UNION ALL SELECT city, 's', most_common_source FROM fire_days
), c AS (
  SELECT city, k, val, count(*) AS n FROM v WHERE val IS NOT NULL GROUP BY ALL
), best AS (
  SELECT city, k, arg_min(val, (-n, val)) AS val FROM c GROUP BY ALL
)
SELECT f.city,
       max(CASE WHEN b.k = 'i' THEN b.val END) AS most_common_incident,
       max(CASE WHEN b.k = 'a' THEN b.val END) AS most_common_agency,
       max(CASE WHEN b.k = 's' THEN b.val END) AS most_common_source
FROM (SELECT DISTINCT city FROM fire_days) f LEFT JOIN best b USING (city)
GROUP BY f.city

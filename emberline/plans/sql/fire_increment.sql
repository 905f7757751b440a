-- Stored fire rows with the city-days of each city's newest successful current fetch replaced.
WITH fetches AS (
  SELECT city, fetch_date, fetched_at, bool_or(error IS NOT NULL) AS failed,
    min(page_no) = 0 AND count(DISTINCT page_no) = max(page_no) + 1
      AND NOT coalesce(arg_max(exceeded_transfer_limit, page_no), false) AS complete
  FROM fire_current_pages GROUP BY ALL
), newest AS (
  SELECT city, fetch_date, max(fetched_at) AS fetched_at FROM fetches WHERE NOT failed AND complete GROUP BY ALL
), days AS (
  SELECT city, fetch_date, fetched_at, fetch_date - 1 AS date FROM newest
  UNION ALL SELECT city, fetch_date, fetched_at, fetch_date FROM newest
), o AS (
  SELECT city, date, max(fetch_date) AS fetch_date FROM days GROUP BY ALL
), owner AS (
  SELECT o.city, o.date, o.fetch_date, n.fetched_at FROM o JOIN newest n ON n.city = o.city AND n.fetch_date = o.fetch_date
), x AS (
  SELECT city, fetch_date, fetched_at, unnest(features) AS f FROM fire_current_pages WHERE error IS NULL
), feats AS (
  SELECT x.city, CAST(DATE '1970-01-01' + floor(f.attributes.attr_FireDiscoveryDateTime / 86400000)::INTEGER AS DATE) AS date,
    coalesce(nullif(f.attributes.attr_IncidentName, ''), f.attributes.poly_IncidentName) AS name,
    f.attributes.attr_CalculatedAcres AS acres, f.attributes.attr_POOResponsibleAgency AS agency,
    f.attributes.attr_IncidentTypeCategory AS itype
  FROM x JOIN owner ON owner.city = x.city AND owner.fetch_date = x.fetch_date AND owner.fetched_at = x.fetched_at
  WHERE f.attributes.attr_FireDiscoveryDateTime IS NOT NULL AND f.attributes.attr_FireDiscoveryDateTime <> 0
    AND abs(f.attributes.attr_FireDiscoveryDateTime) <= 9223372036854
    AND CAST(DATE '1970-01-01' + floor(f.attributes.attr_FireDiscoveryDateTime / 86400000)::INTEGER AS DATE) = owner.date
), rows AS (
  SELECT o.date, o.city, count(f.name)::BIGINT AS incident_count, round_even(round((coalesce(sum(f.acres), 0.0)) * 1000.0, 9), 0) / 1000.0 AS total_acres,
    round_even(round((avg(f.acres)) * 1000.0, 9), 0) / 1000.0 AS avg_acres, round_even(round((max(f.acres)) * 1000.0, 9), 0) / 1000.0 AS max_acres
  FROM owner o LEFT JOIN feats f ON f.city = o.city AND f.date = o.date GROUP BY o.date, o.city
), full_rows AS (
  SELECT o.*, (SELECT arg_min(val, (-n, val)) FROM (SELECT name AS val, count(*) AS n FROM feats f2 WHERE f2.city = o.city AND f2.date = o.date AND name IS NOT NULL GROUP BY name)) AS most_common_incident, (SELECT arg_min(val, (-n, val)) FROM (SELECT agency AS val, count(*) AS n FROM feats f2 WHERE f2.city = o.city AND f2.date = o.date AND agency IS NOT NULL GROUP BY agency)) AS most_common_agency,
    (SELECT arg_min(val, (-n, val)) FROM (SELECT itype AS val, count(*) AS n FROM feats f2 WHERE f2.city = o.city AND f2.date = o.date AND itype IS NOT NULL GROUP BY itype)) AS most_common_source FROM rows o
)
SELECT s.* FROM fire_days s WHERE NOT EXISTS (SELECT 1 FROM full_rows r WHERE r.city = s.city AND r.date = s.date)
UNION ALL SELECT * FROM full_rows

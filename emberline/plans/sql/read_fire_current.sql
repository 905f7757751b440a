-- Successful current-fire pages flattened to one row per feature.
WITH x AS (
  SELECT fetch_id, city, fetch_date, fetched_at, (generate_subscripts(features, 1) - 1)::INTEGER AS position,
    unnest(features) AS f
  FROM fire_current_pages WHERE error IS NULL
)
SELECT fetch_id, position, city, fetch_date, fetched_at,
  CASE WHEN f.attributes.attr_FireDiscoveryDateTime IS NULL OR f.attributes.attr_FireDiscoveryDateTime = 0
         OR abs(f.attributes.attr_FireDiscoveryDateTime) > 9223372036854 THEN NULL
       ELSE CAST(DATE '1970-01-01' + floor(f.attributes.attr_FireDiscoveryDateTime / 86400000)::INTEGER AS DATE) END AS fire_date,
  coalesce(nullif(f.attributes.attr_IncidentName, ''), f.attributes.poly_IncidentName) AS incident_name,
  f.attributes.attr_CalculatedAcres AS acres, f.attributes.attr_POOResponsibleAgency AS agency,
  f.attributes.attr_FireBehaviorGeneral AS fire_behavior, f.attributes.attr_IncidentTypeCategory AS incident_type
FROM x

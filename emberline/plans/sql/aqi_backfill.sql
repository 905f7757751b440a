-- Raw AQI table: per (date, city) the peak reading within 60 km over the five-year window.
WITH t AS (
  SELECT try_strptime(regexp_extract(source_file, '(?:^|/)([0-9]{8})/[^/]*$', 1), '%Y%m%d')::DATE AS date,
    aqsid, site_name, parameter_name AS parameter,
    CASE WHEN regexp_matches(regexp_replace(aqi, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(regexp_replace(aqi, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS aqi,
    CASE WHEN regexp_matches(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude,
    CASE WHEN regexp_matches(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude
  FROM aqi_file_lines
), v AS (SELECT * FROM t WHERE aqi IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND isfinite(aqi) AND isfinite(latitude) AND isfinite(longitude) AND aqi >= 0), m AS (
  SELECT v.*, l.city, 12742.0 * asin(sqrt(least(pow(sin((radians(l.lat) - radians(v.latitude)) / 2), 2) + cos(radians(v.latitude)) * cos(radians(l.lat)) * pow(sin((radians(l.lon) - radians(v.longitude)) / 2), 2), 1.0))) AS distance_km
  FROM v, locations l
  WHERE v.date BETWEEN DATE '2026-07-01' - 1825 AND DATE '2026-07-01' - 1
    AND 12742.0 * asin(sqrt(least(pow(sin((radians(l.lat) - radians(v.latitude)) / 2), 2) + cos(radians(v.latitude)) * cos(radians(l.lat)) * pow(sin((radians(l.lon) - radians(v.longitude)) / 2), 2), 1.0))) <= 60
)
SELECT date, city, arg_min(site_name, (-aqi, aqsid IS NULL, coalesce(aqsid, ''), parameter IS NULL, coalesce(parameter, ''), site_name IS NULL, coalesce(site_name, ''), site_name)) FILTER (WHERE site_name IS NOT NULL) AS site_name, arg_min(parameter, (-aqi, aqsid IS NULL, coalesce(aqsid, ''), parameter IS NULL, coalesce(parameter, ''), site_name IS NULL, coalesce(site_name, ''), parameter)) FILTER (WHERE parameter IS NOT NULL) AS parameter, max(aqi) AS aqi,
  arg_min(latitude, (-aqi, aqsid IS NULL, coalesce(aqsid, ''), parameter IS NULL, coalesce(parameter, ''), site_name IS NULL, coalesce(site_name, ''), latitude)) FILTER (WHERE latitude IS NOT NULL) AS latitude, arg_min(longitude, (-aqi, aqsid IS NULL, coalesce(aqsid, ''), parameter IS NULL, coalesce(parameter, ''), site_name IS NULL, coalesce(site_name, ''), longitude)) FILTER (WHERE longitude IS NOT NULL) AS longitude, arg_min(distance_km, (-aqi, aqsid IS NULL, coalesce(aqsid, ''), parameter IS NULL, coalesce(parameter, ''), site_name IS NULL, coalesce(site_name, ''), distance_km)) FILTER (WHERE distance_km IS NOT NULL) AS distance_km, arg_min(aqsid, (-aqi, aqsid IS NULL, coalesce(aqsid, ''), parameter IS NULL, coalesce(parameter, ''), site_name IS NULL, coalesce(site_name, ''), aqsid)) FILTER (WHERE aqsid IS NOT NULL) AS aqsid
FROM m GROUP BY date, city

-- Every valid AQI reading paired with every city within 60 km (brute force).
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
  AND isfinite(aqi) AND isfinite(latitude) AND isfinite(longitude) AND aqi >= 0)
SELECT v.date, v.aqsid, v.site_name, v.parameter, v.aqi, v.latitude, v.longitude, l.city,
  12742.0 * asin(sqrt(least(pow(sin((radians(l.lat) - radians(v.latitude)) / 2), 2) + cos(radians(v.latitude)) * cos(radians(l.lat)) * pow(sin((radians(l.lon) - radians(v.longitude)) / 2), 2), 1.0))) AS distance_km
FROM v, locations l WHERE 12742.0 * asin(sqrt(least(pow(sin((radians(l.lat) - radians(v.latitude)) / 2), 2) + cos(radians(v.latitude)) * cos(radians(l.lat)) * pow(sin((radians(l.lon) - radians(v.longitude)) / 2), 2), 1.0))) <= 60

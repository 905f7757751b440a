-- Stored AQI rows plus each fetch's peak observation (earliest on a tie).
WITH o AS (
  SELECT fetch_id, city, fetched_at, (generate_subscripts(arr, 1) - 1)::INTEGER AS position, unnest(arr) AS e
  FROM (SELECT fetch_id, city, fetched_at,
          CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
               THEN from_json(body, '[{"DateObserved":"VARCHAR","ParameterName":"VARCHAR","AQI":"DOUBLE"}]') END AS arr
        FROM aqi_observation_payloads)
), p AS (
  SELECT fetch_id, city, arg_max(e, (e.AQI, -position)) AS e FROM o WHERE e.AQI IS NOT NULL GROUP BY fetch_id, city
)
SELECT * FROM aqi_days
UNION ALL
SELECT try_strptime(regexp_replace(p.e.DateObserved, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE AS date, city, NULL AS site_name, p.e.ParameterName AS parameter, p.e.AQI AS aqi,
  NULL AS latitude, NULL AS longitude, NULL AS distance_km, NULL AS aqsid FROM p

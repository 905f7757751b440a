-- Current-observation payloads, one row per array element with its position.
WITH o AS (
  SELECT fetch_id, city, fetched_at, (generate_subscripts(arr, 1) - 1)::INTEGER AS position, unnest(arr) AS e
  FROM (SELECT fetch_id, city, fetched_at,
          CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
               THEN from_json(body, '[{"DateObserved":"VARCHAR","ParameterName":"VARCHAR","AQI":"DOUBLE"}]') END AS arr
        FROM aqi_observation_payloads)
)
SELECT fetch_id, city, position, try_strptime(regexp_replace(e.DateObserved, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE AS date, e.ParameterName AS parameter, e.AQI AS aqi FROM o

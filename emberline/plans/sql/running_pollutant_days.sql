-- Running row count per city and pollutant in date order (NULL pollutant one group).
SELECT city, date, site_name, parameter, aqi,
  count(*) OVER (PARTITION BY city, parameter ORDER BY date NULLS LAST, site_name NULLS LAST, aqi NULLS LAST,
                 latitude NULLS LAST, longitude NULLS LAST, distance_km NULLS LAST, aqsid NULLS LAST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS days_in_aqi_parameter_type
FROM aqi_days

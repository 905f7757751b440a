-- Mean AQI per (city, date, site, pollutant) with its health label.
SELECT city, date, site_name, parameter, avg(aqi) AS avg_aqi,
       CASE WHEN avg(aqi) <= 50 THEN 'Good' WHEN avg(aqi) <= 100 THEN 'Moderate'
            WHEN avg(aqi) <= 150 THEN 'Unhealthy for Sensitive Groups'
            WHEN avg(aqi) <= 200 THEN 'Unhealthy' WHEN avg(aqi) <= 300 THEN 'Very Unhealthy'
            ELSE 'Hazardous' END AS aqi_label
FROM aqi_days GROUP BY city, date, site_name, parameter

-- AQI forecast history: AQI rows of the last 60 months with that day's weather.
SELECT a.date, a.city, a.parameter, a.aqi, w.wind_speed_10m_max, w.temp_mean, w.precipitation_sum
FROM aqi_days a LEFT JOIN weather_days w ON a.date = w.date AND a.city = w.city
WHERE a.aqi IS NOT NULL AND a.date >= DATE '2021-07-01'

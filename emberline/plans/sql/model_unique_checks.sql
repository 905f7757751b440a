-- (city, date) pairs occurring more than once in each daily model.
SELECT 'historical_transform' AS model, city, date, count(*)::BIGINT AS row_count FROM ({historical_transform}) GROUP BY city, date HAVING count(*) > 1
UNION ALL
SELECT 'historical_analytics' AS model, city, date, count(*)::BIGINT AS row_count FROM ({historical_analytics}) GROUP BY city, date HAVING count(*) > 1
UNION ALL
SELECT 'realtime_analytics' AS model, city, date, count(*)::BIGINT AS row_count FROM ({realtime_analytics}) GROUP BY city, date HAVING count(*) > 1
UNION ALL
SELECT 'forecast_transform' AS model, city, date, count(*)::BIGINT AS row_count FROM ({forecast_transform}) GROUP BY city, date HAVING count(*) > 1
UNION ALL
SELECT 'forecast_analytics' AS model, city, date, count(*)::BIGINT AS row_count FROM ({forecast_analytics}) GROUP BY city, date HAVING count(*) > 1

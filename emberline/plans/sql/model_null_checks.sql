-- NULL city and date counts of the five daily models.
SELECT 'historical_transform' AS model, c.* FROM (SELECT unnest([
  {'column_name': 'city', 'null_count': count(*) FILTER (WHERE city IS NULL), 'passed': count(city) = count(*)},
  {'column_name': 'date', 'null_count': count(*) FILTER (WHERE date IS NULL), 'passed': count(date) = count(*)}], recursive := true)
  FROM ({historical_transform})) c
UNION ALL
SELECT 'historical_analytics' AS model, c.* FROM (SELECT unnest([
  {'column_name': 'city', 'null_count': count(*) FILTER (WHERE city IS NULL), 'passed': count(city) = count(*)},
  {'column_name': 'date', 'null_count': count(*) FILTER (WHERE date IS NULL), 'passed': count(date) = count(*)}], recursive := true)
  FROM ({historical_analytics})) c
UNION ALL
SELECT 'realtime_analytics' AS model, c.* FROM (SELECT unnest([
  {'column_name': 'city', 'null_count': count(*) FILTER (WHERE city IS NULL), 'passed': count(city) = count(*)},
  {'column_name': 'date', 'null_count': count(*) FILTER (WHERE date IS NULL), 'passed': count(date) = count(*)}], recursive := true)
  FROM ({realtime_analytics})) c
UNION ALL
SELECT 'forecast_transform' AS model, c.* FROM (SELECT unnest([
  {'column_name': 'city', 'null_count': count(*) FILTER (WHERE city IS NULL), 'passed': count(city) = count(*)},
  {'column_name': 'date', 'null_count': count(*) FILTER (WHERE date IS NULL), 'passed': count(date) = count(*)}], recursive := true)
  FROM ({forecast_transform})) c
UNION ALL
SELECT 'forecast_analytics' AS model, c.* FROM (SELECT unnest([
  {'column_name': 'city', 'null_count': count(*) FILTER (WHERE city IS NULL), 'passed': count(city) = count(*)},
  {'column_name': 'date', 'null_count': count(*) FILTER (WHERE date IS NULL), 'passed': count(date) = count(*)}], recursive := true)
  FROM ({forecast_analytics})) c

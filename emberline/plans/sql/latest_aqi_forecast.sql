-- Newest AQI forecast run's row per city, day and pollutant (NULL a value); among
-- different rows of that run, the greatest by the remaining columns (NULL lowest).
SELECT unnest(r) FROM (SELECT arg_max(f, (forecast_generated_at IS NOT NULL, coalesce(forecast_generated_at, DATE '0001-01-01'),
    aqi IS NOT NULL, coalesce(aqi, 0), is_forecast IS NOT NULL, coalesce(is_forecast, false))) AS r
FROM aqi_forecast_runs f GROUP BY city, date, parameter)

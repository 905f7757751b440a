-- Newest fire forecast run's row per city and day; among different rows of that
-- run, the greatest by the remaining columns in table order (NULL lowest).
SELECT unnest(r) FROM (SELECT arg_max(f, (forecast_generated_at IS NOT NULL, coalesce(forecast_generated_at, DATE '0001-01-01'),
    incident_count IS NOT NULL, coalesce(incident_count, 0), total_acres IS NOT NULL, coalesce(total_acres, 0),
    avg_acres IS NOT NULL, coalesce(avg_acres, 0), max_acres IS NOT NULL, coalesce(max_acres, 0),
    most_common_incident IS NOT NULL, coalesce(most_common_incident, ''),
    most_common_agency IS NOT NULL, coalesce(most_common_agency, ''),
    most_common_source IS NOT NULL, coalesce(most_common_source, ''),
    is_forecast IS NOT NULL, coalesce(is_forecast, false), horizon_day IS NOT NULL, coalesce(horizon_day, 0))) AS r
FROM fire_forecast_runs f GROUP BY city, date)

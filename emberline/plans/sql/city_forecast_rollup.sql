-- Per-city summary of the newest forecast horizon.
WITH lf AS (
SELECT unnest(r) FROM (SELECT arg_max(f, (forecast_generated_at IS NOT NULL, coalesce(forecast_generated_at, DATE '0001-01-01'),
    incident_count IS NOT NULL, coalesce(incident_count, 0), total_acres IS NOT NULL, coalesce(total_acres, 0),
    avg_acres IS NOT NULL, coalesce(avg_acres, 0), max_acres IS NOT NULL, coalesce(max_acres, 0),
    most_common_incident IS NOT NULL, coalesce(most_common_incident, ''),
    most_common_agency IS NOT NULL, coalesce(most_common_agency, ''),
    most_common_source IS NOT NULL, coalesce(most_common_source, ''),
    is_forecast IS NOT NULL, coalesce(is_forecast, false), horizon_day IS NOT NULL, coalesce(horizon_day, 0))) AS r
FROM fire_forecast_runs f GROUP BY city, date)
), la AS (
SELECT unnest(r) FROM (SELECT arg_max(f, (forecast_generated_at IS NOT NULL, coalesce(forecast_generated_at, DATE '0001-01-01'),
    aqi IS NOT NULL, coalesce(aqi, 0), is_forecast IS NOT NULL, coalesce(is_forecast, false))) AS r
FROM aqi_forecast_runs f GROUP BY city, date, parameter)
), j AS (
  SELECT lf.city, lf.date, lf.incident_count, lf.total_acres, lf.avg_acres, lf.max_acres,
    lf.most_common_incident, lf.most_common_agency, lf.most_common_source,
    lf.forecast_generated_at AS wildfire_forecast_generated_at, la.aqi, la.parameter AS aqi_parameter,
    la.is_forecast AS aqi_is_forecast, la.forecast_generated_at AS aqi_forecast_generated_at
  FROM lf LEFT JOIN la ON lf.city = la.city AND lf.date = la.date
), ft AS (
  SELECT *,
    CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' WHEN month(date) IN (3, 4, 5) THEN 'Spring'
         WHEN month(date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
    least(100.0, 2 * coalesce(incident_count, 0.0) + CASE WHEN total_acres > 50 THEN 20 ELSE 0 END
          + CASE WHEN max_acres > 20 THEN 10 ELSE 0 END) AS wildfire_risk_score,
    CASE WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Bad' ELSE 'Terrible' END AS aqi_range
  FROM j
), d AS (
  SELECT *,
    CASE WHEN incident_count >= 5 THEN 1 ELSE 0 END::INTEGER AS high_incident_day,
    CASE WHEN total_acres >= 100 THEN 1 ELSE 0 END::INTEGER AS high_wildfire_area_day,
    CASE WHEN aqi > 100 THEN 1 ELSE 0 END::INTEGER AS high_aqi_day,
    CASE WHEN wildfire_risk_score >= 75 AND aqi > 150 THEN 1 ELSE 0 END::INTEGER AS extreme_risk_day,
    CASE WHEN incident_count >= 5 OR total_acres >= 100 OR wildfire_risk_score >= 75 THEN 'High'
         WHEN incident_count >= 2 OR total_acres >= 50 OR wildfire_risk_score >= 50 THEN 'Medium' ELSE 'Low' END AS forecast_impact_tier
  FROM ft
), r AS (
  SELECT city, count(*)::BIGINT AS total_rows, count(DISTINCT date)::BIGINT AS forecast_days,
    sum(high_incident_day)::BIGINT AS high_incident_days, sum(high_wildfire_area_day)::BIGINT AS high_wildfire_area_days,
    sum(high_aqi_day)::BIGINT AS high_aqi_days, count(DISTINCT aqi_parameter)::BIGINT AS aqi_parameter_types,
    max(wildfire_risk_score) AS max_risk, max(most_common_incident) AS wildfire_incident_source
  FROM d GROUP BY city
), r2 AS (
  SELECT *, total_rows AS days_in_aqi_parameter_types,
    CASE WHEN high_incident_days >= 5 OR high_wildfire_area_days >= 5 OR max_risk >= 75 THEN 'High Impact Area'
         WHEN high_incident_days >= 2 OR high_aqi_days >= 3 OR max_risk >= 50 THEN 'Medium Impact Area'
         ELSE 'Lower Impact Area' END AS area_impact_level
  FROM r
)
SELECT city, total_rows, days_in_aqi_parameter_types, forecast_days, high_incident_days, high_wildfire_area_days,
  high_aqi_days, aqi_parameter_types, max_risk, wildfire_incident_source, area_impact_level FROM r2

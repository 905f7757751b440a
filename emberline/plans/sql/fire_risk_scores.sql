-- Risk score, flags, tier and area-incident score of every stored fire day.
SELECT city, date, incident_count, total_acres, max_acres,
  CASE WHEN incident_count IS NULL THEN NULL ELSE least(100, 2 * incident_count
       + CASE WHEN total_acres > 50 THEN 20 ELSE 0 END + CASE WHEN max_acres > 20 THEN 10 ELSE 0 END) END::BIGINT AS risk_history,
  least(100, 2 * coalesce(incident_count, 0)
       + CASE WHEN total_acres > 50 THEN 20 ELSE 0 END + CASE WHEN max_acres > 20 THEN 10 ELSE 0 END)::BIGINT AS risk_forecast,
  CASE WHEN incident_count >= 5 THEN 1 ELSE 0 END::INTEGER AS high_incident_day,
  CASE WHEN total_acres >= 100 THEN 1 ELSE 0 END::INTEGER AS high_wildfire_area_day,
  CASE WHEN incident_count >= 5 OR total_acres >= 100 THEN 'High'
       WHEN incident_count >= 2 OR total_acres >= 50 THEN 'Medium' ELSE 'Lower' END AS daily_impact_tier,
  least(100.0, 2.0 * coalesce(incident_count, 0) + least(50.0, coalesce(total_acres, 0.0) / 10)) AS area_incident_impact_score
FROM fire_days

-- Running incident and acreage totals per city in date order, with an impact level.
WITH r AS (
  SELECT city, date, incident_count, total_acres,
    sum(coalesce(incident_count, 0)) OVER w AS cumulative_incidents,
    sum(coalesce(total_acres, 0.0)) OVER w AS cumulative_wildfire_area
  FROM fire_days
  WINDOW w AS (PARTITION BY city ORDER BY date NULLS LAST, incident_count NULLS LAST, total_acres NULLS LAST,
               avg_acres NULLS LAST, max_acres NULLS LAST, most_common_incident NULLS LAST,
               most_common_agency NULLS LAST, most_common_source NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT city, date, incident_count, total_acres, cumulative_incidents::BIGINT AS cumulative_incidents,
  cumulative_wildfire_area,
  CASE WHEN cumulative_incidents >= 100 OR cumulative_wildfire_area >= 5000 THEN 'High Impact'
       WHEN cumulative_incidents >= 50 OR cumulative_wildfire_area >= 2000 THEN 'Medium Impact'
       ELSE 'Lower Impact' END AS cumulative_high_impact_area
FROM r

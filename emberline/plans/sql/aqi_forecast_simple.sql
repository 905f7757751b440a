-- Simple AQI forecast: base AQI plus weather-weighted fire impact, unguarded.
WITH h AS (
  SELECT a.date, a.city, a.parameter, a.aqi, w.wind_speed_10m_max, w.temp_mean, w.precipitation_sum
  FROM aqi_days a LEFT JOIN weather_days w ON a.date = w.date AND a.city = w.city
  WHERE a.aqi IS NOT NULL AND a.date >= DATE '2021-07-01'
), b AS (
  SELECT count(*) AS n,
    avg(wind_speed_10m_max) AS fw, min(wind_speed_10m_max) AS lw, max(wind_speed_10m_max) AS hw,
    avg(temp_mean) AS ft, min(temp_mean) AS lt, max(temp_mean) AS ht,
    avg(precipitation_sum) AS fp, min(precipitation_sum) AS lp, max(precipitation_sum) AS hp
  FROM h
), s AS (
  SELECT h.*, b.n,
    (b.fw IS NULL OR b.lw = b.hw) AS dw, (b.ft IS NULL OR b.lt = b.ht) AS dt, (b.fp IS NULL OR b.lp = b.hp) AS dp,
    CASE WHEN b.fw IS NULL OR b.lw = b.hw THEN 0.0 ELSE (coalesce(h.wind_speed_10m_max, b.fw) - b.lw) / (b.hw - b.lw) END AS sw,
    CASE WHEN b.ft IS NULL OR b.lt = b.ht THEN 0.0 ELSE (coalesce(h.temp_mean, b.ft) - b.lt) / (b.ht - b.lt) END AS st,
    CASE WHEN b.fp IS NULL OR b.lp = b.hp THEN 0.0 ELSE (coalesce(h.precipitation_sum, b.fp) - b.lp) / (b.hp - b.lp) END AS sp
  FROM h CROSS JOIN b
), f AS (
  SELECT city, avg(sw) AS wind, avg(st) AS temp, avg(sp) AS precip, bool_or(dw OR dt OR dp) AS anydeg,
    avg(aqi) AS base_aqi
  FROM s GROUP BY city
), fire AS (
  SELECT unnest(r) FROM (SELECT arg_max(f, (forecast_generated_at IS NOT NULL, coalesce(forecast_generated_at, DATE '0001-01-01'),
    incident_count IS NOT NULL, coalesce(incident_count, 0), total_acres IS NOT NULL, coalesce(total_acres, 0),
    avg_acres IS NOT NULL, coalesce(avg_acres, 0), max_acres IS NOT NULL, coalesce(max_acres, 0),
    most_common_incident IS NOT NULL, coalesce(most_common_incident, ''),
    most_common_agency IS NOT NULL, coalesce(most_common_agency, ''),
    most_common_source IS NOT NULL, coalesce(most_common_source, ''),
    is_forecast IS NOT NULL, coalesce(is_forecast, false), horizon_day IS NOT NULL, coalesce(horizon_day, 0))) AS r
  FROM fire_forecast_runs f GROUP BY city, date)
)
SELECT fire.date, fire.city, round_even(round((f.base_aqi + (2 * fire.incident_count + 0.02::DOUBLE * fire.total_acres) * (1.0 + coalesce(CASE WHEN (SELECT bool_or(anydeg) FROM f) THEN 0.0 ELSE (0.5::DOUBLE * f.wind + 0.3::DOUBLE * f.temp + 0.2::DOUBLE * (1.0 - f.precip)) END, 0.0))) * 100.0, 9), 0) / 100.0 AS aqi, true AS is_forecast, DATE '2026-07-01' AS forecast_generated_at
FROM fire LEFT JOIN f ON fire.city = f.city WHERE (SELECT n FROM b) > 0

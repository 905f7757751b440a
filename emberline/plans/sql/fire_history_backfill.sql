-- Gap-free raw fire table from the perimeter feed matched to city boxes.
WITH x AS (
  SELECT page_id, (generate_subscripts(features, 1) - 1)::INTEGER AS position, unnest(features) AS f
  FROM fire_history_pages
), feats AS (
  SELECT x.f.attributes.IRWINID AS irwin_id, x.f.attributes.INCIDENT AS incident, x.f.attributes.GIS_ACRES AS gis_acres,
    x.f.attributes.AGENCY AS agency, x.f.attributes."SOURCE" AS source, x.f.attributes.FIRE_YEAR_INT AS fire_year,
    x.f.extent AS extent, coalesce(CASE WHEN regexp_matches(x.f.attributes.DATE_CUR, '^[0-9]{14}$') THEN try_strptime(x.f.attributes.DATE_CUR, '%Y%m%d%H%M%S') END::DATE, CASE WHEN regexp_matches(x.f.attributes.DATE_CUR, '^[0-9]{8}$') THEN try_strptime(x.f.attributes.DATE_CUR, '%Y%m%d') END::DATE, CASE WHEN regexp_matches(x.f.attributes.DATE_CUR, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(x.f.attributes.DATE_CUR, '%Y-%m-%d') END::DATE) AS date
  FROM x
), m AS (
  SELECT feats.*, l.city FROM feats, locations l
  WHERE feats.date BETWEEN DATE '2026-07-01' - 1825 AND DATE '2026-07-01' - 1 AND feats.fire_year >= 2020
    AND feats.extent.ymin <= l.lat + 1 AND feats.extent.ymax >= l.lat - 1
    AND feats.extent.xmin <= l.lon + 1 AND feats.extent.xmax >= l.lon - 1
), g AS (
  SELECT city, date, count(irwin_id)::BIGINT AS incident_count, coalesce(sum(gis_acres), 0.0) AS total_acres,
    avg(gis_acres) AS avg_acres, max(gis_acres) AS max_acres
  FROM m GROUP BY city, date
), daily AS (
  SELECT g.*, (SELECT arg_min(val, (-n, val)) FROM (SELECT incident AS val, count(*) AS n FROM m m2 WHERE m2.city = g.city AND m2.date = g.date AND incident IS NOT NULL GROUP BY incident)) AS most_common_incident,
    (SELECT arg_min(val, (-n, val)) FROM (SELECT agency AS val, count(*) AS n FROM m m2 WHERE m2.city = g.city AND m2.date = g.date AND agency IS NOT NULL GROUP BY agency)) AS most_common_agency, (SELECT arg_min(val, (-n, val)) FROM (SELECT source AS val, count(*) AS n FROM m m2 WHERE m2.city = g.city AND m2.date = g.date AND source IS NOT NULL GROUP BY source)) AS most_common_source
  FROM g
), cal AS (
  SELECT c.city, CAST(d.d AS DATE) AS date FROM (SELECT DISTINCT city FROM m) c,
    (SELECT unnest(range(DATE '2026-07-01' - 1825, DATE '2026-07-01', INTERVAL 1 DAY)) AS d) d
), filled AS (
  SELECT cal.date, cal.city, coalesce(daily.incident_count, 0)::BIGINT AS incident_count,
    coalesce(daily.total_acres, 0.0) AS total_acres, daily.avg_acres, daily.max_acres, daily.most_common_incident,
    daily.most_common_agency, daily.most_common_source
  FROM cal LEFT JOIN daily ON cal.city = daily.city AND cal.date = daily.date
)
SELECT * FROM filled

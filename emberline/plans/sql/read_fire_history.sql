-- Perimeter pages flattened to one row per feature.
WITH x AS (
  SELECT page_id, (generate_subscripts(features, 1) - 1)::INTEGER AS position, unnest(features) AS f
  FROM fire_history_pages
)
SELECT page_id, position, f.attributes.IRWINID AS irwin_id, f.attributes.INCIDENT AS incident,
  f.attributes.GIS_ACRES AS gis_acres, f.attributes.DATE_CUR AS date_cur, f.attributes.FIRE_YEAR_INT AS fire_year,
  f.attributes.AGENCY AS agency, f.attributes."SOURCE" AS source,
  f.extent.xmin AS xmin, f.extent.ymin AS ymin, f.extent.xmax AS xmax, f.extent.ymax AS ymax
FROM x

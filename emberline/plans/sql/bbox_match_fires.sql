-- Every perimeter feature paired with every city box its extent touches.
WITH x AS (
  SELECT page_id, (generate_subscripts(features, 1) - 1)::INTEGER AS position, unnest(features) AS f
  FROM fire_history_pages
)
SELECT x.page_id, x.position, l.city, x.f.attributes.IRWINID AS irwin_id, x.f.attributes.DATE_CUR AS date_cur,
  x.f.attributes.GIS_ACRES AS gis_acres
FROM x, locations l WHERE (x.f.extent.ymin <= l.lat + 1 AND x.f.extent.ymax >= l.lat - 1 AND x.f.extent.xmin <= l.lon + 1 AND x.f.extent.xmax >= l.lon - 1)

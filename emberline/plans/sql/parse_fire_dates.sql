-- Distinct perimeter date texts, parsed by the first of three layouts that fits.
WITH f AS (SELECT unnest(features) AS f FROM fire_history_pages)
SELECT f.attributes.DATE_CUR AS date_cur,
  coalesce(CASE WHEN regexp_matches(f.attributes.DATE_CUR, '^[0-9]{14}$') THEN try_strptime(f.attributes.DATE_CUR, '%Y%m%d%H%M%S') END::DATE,
           CASE WHEN regexp_matches(f.attributes.DATE_CUR, '^[0-9]{8}$') THEN try_strptime(f.attributes.DATE_CUR, '%Y%m%d') END::DATE,
           CASE WHEN regexp_matches(f.attributes.DATE_CUR, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(f.attributes.DATE_CUR, '%Y-%m-%d') END::DATE) AS fire_date,
  count(*)::BIGINT AS features
FROM f WHERE f.attributes.DATE_CUR IS NOT NULL GROUP BY 1, 2

-- City-days whose fetches all failed, with the newest failed fetch's error.
WITH f AS (
  SELECT city, fetch_date, fetched_at, bool_or(error IS NOT NULL) AS failed, min(error) AS error
  FROM fire_current_pages GROUP BY ALL
)
SELECT city, fetch_date, count(*)::BIGINT AS failed_fetches, arg_max(error, fetched_at) AS last_error
FROM f GROUP BY city, fetch_date HAVING bool_and(failed)

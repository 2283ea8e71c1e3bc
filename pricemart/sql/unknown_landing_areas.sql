-- Requested areas with landings but no stored area row.
WITH landings AS (
    SELECT DISTINCT ON (feed_id) feed_id, month_id, city_id,
           http_status = 200 AND body IS NOT NULL AND coalesce(json_valid(body), false)
           AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0 AS usable
    FROM release_feeds
)
SELECT city_id, count(*) AS landings, count(*) FILTER (WHERE usable) AS usable,
       min(month_id) AS first_month, max(month_id) AS last_month
FROM landings
WHERE city_id NOT IN (SELECT city_id FROM areas WHERE city_id IS NOT NULL)
GROUP BY city_id

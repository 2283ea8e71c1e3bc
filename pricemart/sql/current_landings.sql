-- The landing that counts per period and area: latest usable, non-empty one.
WITH landings AS (
    SELECT DISTINCT ON (feed_id) feed_id, month_id, city_id, fetched_at,
           http_status = 200 AND body IS NOT NULL AND coalesce(json_valid(body), false)
           AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0 AS usable
    FROM release_feeds
)
SELECT month_id, city_id,
       arg_max(feed_id, (fetched_at, feed_id)) FILTER (WHERE usable) AS feed_id,
       max(fetched_at) FILTER (WHERE usable) AS fetched_at,
       count(*) AS landings,
       count(*) FILTER (WHERE usable) AS usable
FROM landings
GROUP BY month_id, city_id
HAVING bool_or(usable)

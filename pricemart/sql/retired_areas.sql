-- Stored areas that no used area list of the last 365 days (up to the latest) mentions.
WITH used AS (
    SELECT feed_id, fetched_at, CAST(body AS JSON[]) AS entries
    FROM area_feeds
    WHERE http_status = 200 AND body IS NOT NULL AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'
), listed AS (
    SELECT TRY_CAST(unnest(entries) ->> 'id' AS BIGINT) AS city_id, fetched_at FROM used
), last_listed AS (
    SELECT city_id, max(fetched_at) AS last_listed FROM listed GROUP BY city_id
)
SELECT a.city_id, a.city_name, l.last_listed
FROM areas a LEFT JOIN last_listed l ON l.city_id = a.city_id
WHERE l.last_listed IS NULL OR l.last_listed < (SELECT max(fetched_at) FROM used) - INTERVAL 365 DAY

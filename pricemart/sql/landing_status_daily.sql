-- Landings and body bytes per UTC day and status.
WITH landings AS (
    SELECT DISTINCT ON (feed_id) feed_id, CAST(timezone('UTC', fetched_at) AS DATE) AS day, http_status,
           coalesce(octet_length(encode(body)), 0) AS bytes
    FROM release_feeds
)
SELECT day, http_status, count(*) AS landings, CAST(sum(bytes) AS BIGINT) AS body_bytes
FROM landings
GROUP BY day, http_status

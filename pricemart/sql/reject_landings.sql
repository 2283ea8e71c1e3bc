-- Unusable landings with the first reason that applies.
WITH landings AS (
    SELECT DISTINCT ON (feed_id) feed_id, month_id, city_id, http_status, fetched_at, body
    FROM release_feeds
), reasons AS (
    SELECT feed_id, month_id, city_id, http_status, fetched_at,
           CASE WHEN http_status <> 200 THEN 'status'
                WHEN body IS NULL THEN 'no_body'
                WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'ARRAY' THEN 'bad_json'
                WHEN json_array_length(body) = 0 THEN 'empty' END AS reason
    FROM landings
)
SELECT * FROM reasons WHERE reason IS NOT NULL

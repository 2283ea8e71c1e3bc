-- Usable landings fetched more than 30 days after their period ended.
WITH usable AS (
    SELECT DISTINCT ON (feed_id) feed_id, month_id, city_id, fetched_at,
           (epoch_us(fetched_at)
            - epoch_us(CAST(make_date(CAST(month_id // 100 AS INTEGER), CAST(month_id % 100 AS INTEGER), 1) + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC'))
            / 86400000000.0 AS days_late
    FROM release_feeds
    WHERE http_status = 200 AND body IS NOT NULL AND coalesce(json_valid(body), false)
      AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0
)
SELECT * FROM usable WHERE days_late > 30

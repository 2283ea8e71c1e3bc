-- When each period's first usable release landed, days after the month ended, and areas.
WITH usable AS (
    SELECT * FROM release_feeds
    WHERE http_status = 200 AND body IS NOT NULL AND coalesce(json_valid(body), false)
      AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0
)
SELECT month_id, min(fetched_at) AS first_available,
       (epoch_us(min(fetched_at))
        - epoch_us(CAST(make_date(CAST(month_id // 100 AS INTEGER), CAST(month_id % 100 AS INTEGER), 1) + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC'))
        / 86400000000.0 AS lag_days,
       count(DISTINCT city_id) AS areas
FROM usable
GROUP BY month_id

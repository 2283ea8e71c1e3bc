-- Stored area x period pairs (202001 to 202611) without a usable landing.
WITH periods AS (
    SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS month_id
    FROM generate_series(DATE '2020-01-01', DATE '2026-11-01', INTERVAL 1 MONTH) g(d)
), grid AS (
    SELECT DISTINCT a.city_id, p.month_id FROM areas a CROSS JOIN periods p
), landings AS (
    SELECT month_id, city_id, count(DISTINCT feed_id) AS attempts,
           bool_or(http_status = 200 AND body IS NOT NULL AND coalesce(json_valid(body), false)
                   AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0) AS has_usable
    FROM release_feeds
    GROUP BY month_id, city_id
)
SELECT g.month_id, g.city_id, coalesce(l.attempts, 0) AS attempts
FROM grid g LEFT JOIN landings l ON l.month_id = g.month_id AND l.city_id = g.city_id
WHERE NOT coalesce(l.has_usable, false)

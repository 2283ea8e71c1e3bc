-- Values that differ between the first and the current usable landing of a period and area.
WITH landings AS (
    SELECT DISTINCT ON (feed_id) * FROM release_feeds
), usable AS (
    SELECT * FROM landings
    WHERE http_status = 200 AND body IS NOT NULL AND coalesce(json_valid(body), false)
      AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0
), ends AS (
    SELECT month_id, city_id,
           arg_min(feed_id, (fetched_at, feed_id)) AS first_feed_id,
           arg_max(feed_id, (fetched_at, feed_id)) AS current_feed_id
    FROM usable GROUP BY month_id, city_id HAVING count(*) >= 2
), variables AS (
    SELECT feed_id, unnest(CAST(body AS JSON[])) AS v FROM usable
    WHERE feed_id IN (SELECT first_feed_id FROM ends UNION SELECT current_feed_id FROM ends)
), results AS (
    SELECT feed_id, CAST(v ->> 'id' AS INTEGER) AS aggregate_id, unnest(CAST(v -> 'resultados' AS JSON[])) AS r
    FROM variables WHERE v ->> 'id' IN ('63', '66', '69', '2265')
), cells AS (
    SELECT feed_id, aggregate_id,
           json_keys(r -> 'classificacoes' -> 0 -> 'categoria')[1] AS category_text,
           TRY_CAST((r -> 'series' -> 0 -> 'serie') ->> json_keys(r -> 'series' -> 0 -> 'serie')[1] AS DECIMAL(30, 12)) AS value
    FROM results
), vals AS (
    SELECT feed_id, aggregate_id, TRY_CAST(category_text AS BIGINT) AS category_id,
           CAST(round(avg(value), 6) AS DECIMAL(18, 6)) AS value
    FROM cells WHERE regexp_full_match(category_text, '\s*[+-]?[0-9]+\s*')
    GROUP BY feed_id, aggregate_id, TRY_CAST(category_text AS BIGINT)
), f AS (
    SELECT e.month_id, e.city_id, v.aggregate_id, v.category_id, v.value
    FROM ends e JOIN vals v ON v.feed_id = e.first_feed_id
), c AS (
    SELECT e.month_id, e.city_id, v.aggregate_id, v.category_id, v.value
    FROM ends e JOIN vals v ON v.feed_id = e.current_feed_id
), both_sides AS (
    SELECT coalesce(f.month_id, c.month_id) AS month_id, coalesce(f.city_id, c.city_id) AS city_id,
           coalesce(f.aggregate_id, c.aggregate_id) AS aggregate_id, coalesce(f.category_id, c.category_id) AS category_id,
           f.value AS first_value, c.value AS current_value
    FROM f FULL OUTER JOIN c
      ON f.month_id = c.month_id AND f.city_id = c.city_id AND f.aggregate_id = c.aggregate_id AND f.category_id = c.category_id
)
SELECT b.month_id, b.city_id, b.aggregate_id, b.category_id, b.first_value, b.current_value, e.first_feed_id, e.current_feed_id
FROM both_sides b JOIN ends e ON e.month_id = b.month_id AND e.city_id = b.city_id
WHERE b.first_value IS DISTINCT FROM b.current_value

-- Index level from 100, chaining each series' monthly changes.
SELECT city_id, category_id, month_id,
       100 * product(coalesce(1 + CAST(month_variation AS DOUBLE) / 100, 1.0))
           OVER (PARTITION BY city_id, category_id ORDER BY month_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS index_level
FROM fact

-- 12-month change recomputed from the twelve calendar months ending with the row's.
WITH w AS (
    SELECT city_id, category_id, month_id, twelve_month_variation,
           count(month_variation) OVER y AS n,
           product(1 + CAST(month_variation AS DOUBLE) / 100) OVER y AS p
    FROM fact
    WINDOW y AS (PARTITION BY city_id, category_id ORDER BY (month_id // 100) * 12 + month_id % 100
                 RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
)
SELECT city_id, category_id, month_id, twelve_month_variation AS published,
       (p - 1) * 100 AS recomputed,
       CAST(twelve_month_variation AS DOUBLE) - (p - 1) * 100 AS difference
FROM w
WHERE twelve_month_variation IS NOT NULL AND n = 12

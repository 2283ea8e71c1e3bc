-- Year-to-date change recomputed by compounding the months since January.
WITH w AS (
    SELECT city_id, category_id, month_id, year_to_date_variation,
           count(month_variation) OVER y AS n,
           product(1 + CAST(month_variation AS DOUBLE) / 100) OVER y AS p
    FROM fact
    WINDOW y AS (PARTITION BY city_id, category_id, month_id // 100 ORDER BY month_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT city_id, category_id, month_id, year_to_date_variation AS published,
       (p - 1) * 100 AS recomputed,
       CAST(year_to_date_variation AS DOUBLE) - (p - 1) * 100 AS difference
FROM w
WHERE year_to_date_variation IS NOT NULL AND n = month_id % 100

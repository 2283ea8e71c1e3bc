-- Each series' change over the month without its seasonal pattern: the mean of
-- its calendar month less the mean of its twelve calendar-month means.
WITH means AS (
    SELECT city_id, category_id, month_id % 100 AS m, avg(CAST(month_variation AS DOUBLE)) AS mean, count(*) AS n
    FROM fact
    WHERE month_variation IS NOT NULL
    GROUP BY ALL
), patterns AS (
    SELECT city_id, category_id, avg(mean) AS level
    FROM means
    GROUP BY ALL
    HAVING count(*) = 12 AND min(n) >= 2
)
SELECT f.city_id, f.category_id, f.month_id,
       round(s.mean - p.level, 6) AS seasonal,
       round(CAST(f.month_variation AS DOUBLE) - (s.mean - p.level), 6) AS adjusted
FROM fact f
JOIN means s ON s.city_id = f.city_id AND s.category_id = f.category_id AND s.m = f.month_id % 100
LEFT JOIN patterns p ON p.city_id = f.city_id AND p.category_id = f.category_id
WHERE f.month_variation IS NOT NULL

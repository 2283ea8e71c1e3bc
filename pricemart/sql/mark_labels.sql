-- Marked points with one-decimal percent labels of their binary double value.
WITH pts AS (
    SELECT city_id, category_id, month_date,
           CAST(row_number() OVER w - 1 AS INTEGER) AS pos,
           twelve_month_variation AS value,
           lead(month_date) OVER w IS NULL AS is_last
    FROM fact
    WHERE twelve_month_variation IS NOT NULL
    WINDOW w AS (PARTITION BY city_id, category_id ORDER BY month_date)
)
SELECT city_id, category_id, month_date, pos, value, is_last,
       printf('%.1f', CAST(value AS DOUBLE)) || '%' AS label
FROM pts
WHERE pos % 6 = 0 OR is_last

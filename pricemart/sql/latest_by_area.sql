-- Latest 12-month change of each area's general index.
WITH kept AS (
    SELECT f.city_id, f.category_id, a.city_name, f.month_date, f.twelve_month_variation AS value,
           c.month_abbr || '/' || CAST(c.year AS VARCHAR) AS month
    FROM fact f
    JOIN category_dim d ON d.category_id = f.category_id
    JOIN areas a ON a.city_id = f.city_id
    JOIN calendar_days c ON c."date" = f.month_date
    WHERE d.level = 0 AND f.twelve_month_variation IS NOT NULL
)
SELECT city_id, category_id, city_name, max(month_date) AS month_date,
       arg_max(month, month_date) AS month, arg_max(value, month_date) AS value
FROM kept
GROUP BY city_id, category_id, city_name

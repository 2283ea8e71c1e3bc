-- Capital Serrana's 12-month change of the general index, labelled by month.
WITH kept AS (
    SELECT f.city_id, f.category_id, f.month_date, f.twelve_month_variation AS value,
           c.month_abbr || '/' || CAST(c.year AS VARCHAR) AS month
    FROM fact f
    JOIN category_dim d ON d.category_id = f.category_id
    JOIN areas a ON a.city_id = f.city_id
    JOIN calendar_days c ON c."date" = f.month_date
    WHERE d.level = 0 AND a.city_name = 'Capital Serrana' AND f.twelve_month_variation IS NOT NULL
)
SELECT month, value, month_date, city_id, category_id,
       CAST(row_number() OVER (PARTITION BY city_id, category_id ORDER BY month_date) - 1 AS INTEGER) AS pos
FROM kept

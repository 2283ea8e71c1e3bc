-- Five level-4 categories with the largest change over the month per area and month.
WITH ranked AS (
    SELECT f.month_id, f.city_id, f.category_id, d.category_name, f.month_variation,
           CAST(row_number() OVER (PARTITION BY f.month_id, f.city_id
                                   ORDER BY f.month_variation DESC, f.category_id ASC) AS INTEGER) AS rank
    FROM fact f
    JOIN category_dim d ON d.category_id = f.category_id
    WHERE d.level = 4 AND f.month_variation IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 5

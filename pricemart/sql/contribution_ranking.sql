-- The five level-1 categories contributing most to each area's change over the month.
WITH rows AS (
    SELECT f.month_id, f.city_id, f.category_id,
           CAST(round(f.month_weight * f.month_variation, 4) * 0.01 AS DECIMAL(18, 6)) AS contribution
    FROM fact f JOIN category_dim d ON d.category_id = f.category_id
    WHERE d.level = 1 AND f.month_weight IS NOT NULL AND f.month_variation IS NOT NULL
), ranked AS (
    SELECT month_id, city_id, category_id, contribution,
           CASE WHEN sum(CAST(contribution AS DOUBLE)) OVER g <> 0
                THEN CAST(contribution AS DOUBLE) / sum(CAST(contribution AS DOUBLE)) OVER g END AS share,
           CAST(row_number() OVER (PARTITION BY month_id, city_id ORDER BY contribution DESC, category_id ASC) AS INTEGER) AS rank
    FROM rows
    WINDOW g AS (PARTITION BY month_id, city_id)
)
SELECT * FROM ranked WHERE rank <= 5

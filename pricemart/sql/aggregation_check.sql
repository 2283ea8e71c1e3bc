-- The general index's change over the month against the weighted mean of its level-1 groups.
WITH rows AS (
    SELECT f.month_id, f.city_id, d.level, f.month_variation,
           CAST(f.month_weight AS DOUBLE) AS w, CAST(f.month_variation AS DOUBLE) AS v
    FROM fact f JOIN category_dim d ON d.category_id = f.category_id
    WHERE d.level IN (0, 1)
), agg AS (
    SELECT month_id, city_id,
           max(month_variation) FILTER (WHERE level = 0) AS published,
           count(*) FILTER (WHERE level = 0) AS general_rows,
           sum(w * v) FILTER (WHERE level = 1 AND w IS NOT NULL AND v IS NOT NULL) AS wv,
           sum(w) FILTER (WHERE level = 1 AND w IS NOT NULL AND v IS NOT NULL) AS weight_sum,
           count(*) FILTER (WHERE level = 1 AND w IS NOT NULL AND v IS NOT NULL) AS groups
    FROM rows GROUP BY month_id, city_id
)
SELECT month_id, city_id, published, wv / weight_sum AS recomputed,
       CAST(published AS DOUBLE) - wv / weight_sum AS difference, groups, weight_sum
FROM agg
WHERE general_rows = 1 AND published IS NOT NULL AND groups > 0

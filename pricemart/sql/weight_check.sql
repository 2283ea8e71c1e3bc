-- Sum of the level-1 basket weights per area and month.
SELECT f.month_id, f.city_id, count(*) AS groups, sum(CAST(f.month_weight AS DOUBLE)) AS weight_sum
FROM fact f
JOIN category_dim d ON d.category_id = f.category_id
WHERE d.level = 1
GROUP BY f.month_id, f.city_id

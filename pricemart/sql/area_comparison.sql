-- Areas ranked by the general index's change over the month, per month.
SELECT f.month_id, f.city_id, f.category_id, a.city_name, f.month_variation,
       CAST(rank() OVER (PARTITION BY f.month_id ORDER BY f.month_variation DESC) AS INTEGER) AS rank_in_month
FROM fact f
JOIN category_dim d ON d.category_id = f.category_id
JOIN areas a ON a.city_id = f.city_id
WHERE d.level = 0 AND f.month_variation IS NOT NULL

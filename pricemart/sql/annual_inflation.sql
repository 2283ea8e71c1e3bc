-- December's year-to-date change of each area's general index.
SELECT f.city_id, f.category_id, CAST(f.month_id // 100 AS INTEGER) AS year, f.year_to_date_variation AS value
FROM fact f
JOIN category_dim d ON d.category_id = f.category_id
WHERE d.level = 0 AND f.month_id % 100 = 12 AND f.year_to_date_variation IS NOT NULL

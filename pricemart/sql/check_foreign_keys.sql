-- Fact rows whose area, category or month start is missing from its dimension.
SELECT month_id, city_id, category_id, 'areas' AS dimension
FROM fact WHERE city_id NOT IN (SELECT city_id FROM areas WHERE city_id IS NOT NULL)
UNION ALL
SELECT month_id, city_id, category_id, 'category_dim'
FROM fact WHERE category_id NOT IN (SELECT category_id FROM category_dim WHERE category_id IS NOT NULL)
UNION ALL
SELECT month_id, city_id, category_id, 'calendar_days'
FROM fact WHERE month_date NOT IN (SELECT "date" FROM calendar_days WHERE "date" IS NOT NULL)

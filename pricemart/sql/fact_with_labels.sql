-- Every fact row with all dimension attributes, from left joins.
SELECT f.*, a.city_name, d.category_id_name, d.category_code, d.category_name, d.level,
       c.month_abbr || '/' || CAST(c.year AS VARCHAR) AS month
FROM fact f
LEFT JOIN areas a ON a.city_id = f.city_id
LEFT JOIN category_dim d ON d.category_id = f.category_id
LEFT JOIN calendar_days c ON c."date" = f.month_date

-- Stored text longer than its declared length, in characters.
WITH stage AS (
    SELECT DISTINCT ON (month_id, city_id, aggregate_id) month_id, city_id, aggregate_id, aggregate_name, api_url
    FROM raw_stage
), vals AS (
    SELECT 'areas' AS table_name, 'city_name' AS column_name, CAST(city_id AS VARCHAR) AS key_value,
           length(city_name) AS length, 100 AS max_length FROM areas
    UNION ALL SELECT 'category_dim', 'category_id_name', CAST(category_id AS VARCHAR), length(category_id_name), 100 FROM category_dim
    UNION ALL SELECT 'category_dim', 'category_name', CAST(category_id AS VARCHAR), length(category_name), 2000 FROM category_dim
    UNION ALL SELECT 'calendar_days', 'month_name', CAST("date" AS VARCHAR), length(month_name), 20 FROM calendar_days
    UNION ALL SELECT 'calendar_days', 'month_abbr', CAST("date" AS VARCHAR), length(month_abbr), 3 FROM calendar_days
    UNION ALL SELECT 'raw_stage', 'aggregate_name', concat_ws('|', month_id, city_id, aggregate_id), length(aggregate_name), 100 FROM stage
    UNION ALL SELECT 'raw_stage', 'api_url', concat_ws('|', month_id, city_id, aggregate_id), length(api_url), 2000 FROM stage
)
SELECT table_name, column_name, key_value, CAST(length AS INTEGER) AS length, max_length
FROM vals WHERE length > max_length

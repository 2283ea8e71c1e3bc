-- Key values that repeat or have a NULL part, in the stored tables and the fact.
WITH keyed AS (
    SELECT 'areas' AS table_name, coalesce(CAST(city_id AS VARCHAR), 'NULL') AS key_value, city_id IS NULL AS has_null FROM areas
    UNION ALL
    SELECT 'category_dim', coalesce(CAST(category_id AS VARCHAR), 'NULL'), category_id IS NULL FROM category_dim
    UNION ALL
    SELECT 'calendar_days', coalesce(CAST("date" AS VARCHAR), 'NULL'), "date" IS NULL FROM calendar_days
    UNION ALL
    SELECT 'raw_stage',
           concat_ws('|', coalesce(CAST(month_id AS VARCHAR), 'NULL'), coalesce(CAST(city_id AS VARCHAR), 'NULL'),
                     coalesce(CAST(aggregate_id AS VARCHAR), 'NULL')),
           month_id IS NULL OR city_id IS NULL OR aggregate_id IS NULL
    FROM raw_stage
    UNION ALL
    SELECT 'fact',
           concat_ws('|', CAST(month_id AS VARCHAR), CAST(city_id AS VARCHAR), CAST(category_id AS VARCHAR)),
           false
    FROM fact
)
SELECT table_name, key_value, count(*) AS occurrences
FROM keyed
GROUP BY table_name, key_value
HAVING count(*) > 1 OR bool_or(has_null)

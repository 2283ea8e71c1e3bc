-- Per period: areas, variables, distinct rows and load times of the stored stage.
WITH rows AS (SELECT DISTINCT * FROM raw_stage)
SELECT month_id, count(DISTINCT city_id) AS areas, count(DISTINCT aggregate_id) AS variables,
       count(*) AS stage_rows, min(created_at) AS first_loaded, max(created_at) AS last_loaded
FROM rows
GROUP BY month_id

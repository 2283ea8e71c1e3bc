-- Staged variables that never reach the fact.
WITH rows AS (SELECT DISTINCT * FROM raw_stage WHERE aggregate_id NOT IN (63, 66, 69, 2265))
SELECT aggregate_id, aggregate_name, count(*) AS stage_rows, min(month_id) AS first_month, max(month_id) AS last_month
FROM rows
GROUP BY aggregate_id, aggregate_name

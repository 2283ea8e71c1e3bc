-- Value texts of used stage rows that are not decimal numbers, with counts.
WITH rows AS (
    SELECT DISTINCT month_id, city_id, aggregate_id, json_data
    FROM raw_stage
    WHERE aggregate_id IN (63, 66, 69, 2265)
      AND coalesce(json_valid(json_data), false) AND json_type(json_data) = 'ARRAY'
), results AS (
    SELECT aggregate_id, unnest(CAST(json_data AS JSON[])) AS r FROM rows
), vals AS (
    SELECT aggregate_id,
           (r -> 'series' -> 0 -> 'serie') ->> json_keys(r -> 'series' -> 0 -> 'serie')[1] AS value_text
    FROM results
)
SELECT aggregate_id, value_text, count(*) AS occurrences
FROM vals
WHERE TRY_CAST(value_text AS DECIMAL(30, 12)) IS NULL
GROUP BY aggregate_id, value_text

-- Categories listed more than once in one staged results list, with the fact's average.
WITH rows AS (
    SELECT DISTINCT month_id, city_id, aggregate_id, json_data
    FROM raw_stage
    WHERE aggregate_id IN (63, 66, 69, 2265)
      AND coalesce(json_valid(json_data), false) AND json_type(json_data) = 'ARRAY'
), results AS (
    SELECT month_id, city_id, aggregate_id, unnest(CAST(json_data AS JSON[])) AS r FROM rows
), cells AS (
    SELECT month_id, city_id, aggregate_id,
           json_keys(r -> 'classificacoes' -> 0 -> 'categoria')[1] AS category_text,
           (r -> 'series' -> 0 -> 'serie') ->> json_keys(r -> 'series' -> 0 -> 'serie')[1] AS value_text
    FROM results
), vals AS (
    SELECT month_id, city_id, aggregate_id,
           CASE WHEN regexp_full_match(category_text, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(category_text AS BIGINT) END AS category_id,
           TRY_CAST(value_text AS DECIMAL(30, 12)) AS value
    FROM cells
)
SELECT month_id, city_id, aggregate_id, category_id, count(*) AS occurrences, count(value) AS non_null,
       CAST(round(avg(value), 6) AS DECIMAL(18, 6)) AS average
FROM vals
WHERE category_id IS NOT NULL
GROUP BY month_id, city_id, aggregate_id, category_id
HAVING count(*) >= 2

-- Fact rows from the raw stage: one row per period, area and category, the
-- four used variables averaged over their numeric values.  A period with a
-- used row whose JSON is not a non-empty array, or with a result without an
-- integer category or a value entry, is rejected whole.
WITH used AS (
    SELECT month_id, city_id, aggregate_id, json_data
    FROM raw_stage
    WHERE aggregate_id IN (63, 66, 69, 2265)
), unreadable AS (
    SELECT DISTINCT month_id
    FROM used
    WHERE json_data IS NULL
       OR NOT coalesce(json_valid(json_data), false)
       OR json_type(json_data) <> 'ARRAY'
       OR json_array_length(json_data) = 0
), results AS (
    SELECT month_id, city_id, aggregate_id, unnest(CAST(json_data AS JSON[])) AS r
    FROM used
    WHERE month_id NOT IN (SELECT month_id FROM unreadable)
), cells AS (
    SELECT month_id, city_id, aggregate_id,
           json_keys(r -> 'classificacoes' -> 0 -> 'categoria')[1] AS category_text,
           coalesce(len(json_keys(r -> 'series' -> 0 -> 'serie')), 0) > 0 AS has_value,
           (r -> 'series' -> 0 -> 'serie') ->> json_keys(r -> 'series' -> 0 -> 'serie')[1] AS value_text
    FROM results
), vals AS (
    SELECT month_id, city_id, aggregate_id,
           CASE WHEN regexp_full_match(category_text, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(category_text AS BIGINT) END AS category_id,
           TRY_CAST(value_text AS DECIMAL(30, 12)) AS value,
           has_value
    FROM cells
), bad_periods AS (
    SELECT DISTINCT month_id FROM vals WHERE category_id IS NULL OR NOT has_value
)
SELECT CAST(month_id AS INTEGER) AS month_id,
       make_date(CAST(month_id // 100 AS INTEGER), CAST(month_id % 100 AS INTEGER), 1) AS month_date,
       city_id,
       category_id,
       CAST(round(avg(value) FILTER (WHERE aggregate_id = 63), 6) AS DECIMAL(18, 6)) AS month_variation,
       CAST(round(avg(value) FILTER (WHERE aggregate_id = 69), 6) AS DECIMAL(18, 6)) AS year_to_date_variation,
       CAST(round(avg(value) FILTER (WHERE aggregate_id = 2265), 6) AS DECIMAL(18, 6)) AS twelve_month_variation,
       CAST(round(avg(value) FILTER (WHERE aggregate_id = 66), 6) AS DECIMAL(18, 6)) AS month_weight
FROM vals
WHERE month_id NOT IN (SELECT month_id FROM bad_periods)
GROUP BY month_id, city_id, category_id
HAVING count(value) > 0

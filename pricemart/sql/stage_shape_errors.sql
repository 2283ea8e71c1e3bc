-- Used stage rows whose JSON cannot yield fact rows, with the first reason.
WITH rows AS (
    SELECT DISTINCT ON (month_id, city_id, aggregate_id) month_id, city_id, aggregate_id, json_data
    FROM raw_stage
    WHERE aggregate_id IN (63, 66, 69, 2265)
), shaped AS (
    SELECT month_id, city_id, aggregate_id,
           CASE WHEN coalesce(json_valid(json_data), false) AND json_type(json_data) = 'ARRAY'
                THEN CAST(json_data AS JSON[]) END AS results
    FROM rows
), checked AS (
    SELECT month_id, city_id, aggregate_id,
           CASE WHEN results IS NULL THEN 'bad_json'
                WHEN len(results) = 0 THEN 'empty'
                WHEN list_bool_or(list_transform(results,
                     lambda r: coalesce(len(json_keys(r -> 'classificacoes' -> 0 -> 'categoria')), 0) = 0)) THEN 'no_category'
                WHEN list_bool_or(list_transform(results,
                     lambda r: coalesce(len(json_keys(r -> 'series' -> 0 -> 'serie')), 0) = 0)) THEN 'no_value'
           END AS reason
    FROM shaped
)
SELECT month_id, city_id, aggregate_id, reason FROM checked WHERE reason IS NOT NULL

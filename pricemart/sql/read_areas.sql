-- Area lists to one row per listed entry.
WITH readable AS (
    SELECT feed_id, fetched_at, CAST(body AS JSON[]) AS entries
    FROM area_feeds
    WHERE http_status = 200 AND body IS NOT NULL AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'
), entries AS (
    SELECT feed_id, fetched_at, unnest(entries) AS e, unnest(generate_series(0, len(entries) - 1)) AS entry_pos
    FROM readable
)
SELECT feed_id, fetched_at, CAST(entry_pos AS INTEGER) AS entry_pos,
       CASE WHEN regexp_full_match(e ->> 'id', '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(e ->> 'id' AS BIGINT) END AS city_id,
       e ->> 'nome' AS city_name, e -> 'nivel' ->> 'id' AS level_id
FROM entries

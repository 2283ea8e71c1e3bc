-- Missing months inside each series, one row per gap.
WITH rows AS (
    SELECT city_id, category_id, (month_id // 100) * 12 + month_id % 100 AS pidx,
           lag((month_id // 100) * 12 + month_id % 100) OVER (PARTITION BY city_id, category_id ORDER BY month_id) AS prev_pidx
    FROM fact
)
SELECT city_id, category_id,
       CAST(((prev_pidx) // 12) * 100 + (prev_pidx) % 12 + 1 AS INTEGER) AS gap_first,
       CAST(((pidx - 2) // 12) * 100 + (pidx - 2) % 12 + 1 AS INTEGER) AS gap_last,
       CAST(pidx - prev_pidx - 1 AS INTEGER) AS months
FROM rows
WHERE pidx - prev_pidx > 1

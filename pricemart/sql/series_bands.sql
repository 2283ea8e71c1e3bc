-- Four position bands per series that share their end points.
WITH pts AS (
    SELECT city_id, category_id, month_date, twelve_month_variation AS value,
           CAST(row_number() OVER (PARTITION BY city_id, category_id ORDER BY month_date) - 1 AS INTEGER) AS pos
    FROM fact
    WHERE twelve_month_variation IS NOT NULL
), bands AS (
    SELECT * FROM (VALUES (0, 0, 12), (1, 12, 24), (2, 24, 36), (3, 36, 2147483647)) b(band, lo, hi)
)
SELECT p.city_id, p.category_id, CAST(b.band AS INTEGER) AS band, p.pos, p.month_date, p.value
FROM pts p JOIN bands b ON p.pos BETWEEN b.lo AND b.hi

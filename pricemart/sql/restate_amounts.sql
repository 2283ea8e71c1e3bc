-- Every order's total, dated 25 years later, in the prices of December 2024.
WITH changes AS (
    SELECT month_id // 100 * 12 + month_id % 100 AS month_no, 1 + CAST(month_variation AS DOUBLE) / 100 AS factor
    FROM fact
    WHERE city_id = 3904 AND month_variation > -100
      AND category_id = (SELECT min(category_id) FROM category_dim WHERE level = 0)
), spent AS (
    SELECT o_orderkey, o_totalprice, (year(o_orderdate) + 25) * 12 + month(o_orderdate) AS month_no, 2024 * 12 + 12 AS base
    FROM orders
), months AS (
    SELECT s.month_no, coalesce(product(c.factor ORDER BY c.month_no), 1) AS factor, count(c.month_no) AS known
    FROM (SELECT DISTINCT month_no, base FROM spent WHERE month_no IS NOT NULL) s
    LEFT JOIN changes c ON c.month_no > least(s.month_no, s.base) AND c.month_no <= greatest(s.month_no, s.base)
    GROUP BY s.month_no
)
SELECT s.o_orderkey,
       CAST((s.month_no - 1) // 12 * 100 + (s.month_no - 1) % 12 + 1 AS INTEGER) AS month_id,
       CASE WHEN s.month_no > s.base THEN s.o_totalprice / m.factor ELSE s.o_totalprice * m.factor END AS real_amount,
       CAST(abs(s.month_no - s.base) - m.known AS INTEGER) AS months_missing
FROM spent s
LEFT JOIN months m ON m.month_no = s.month_no

-- Each customer's 12-month inflation in area 3904 in December 2020, weighted by
-- what they spent on each level-1 group.
WITH groups AS (
    SELECT category_code AS g, min(category_id) AS category_id
    FROM category_dim
    WHERE level = 1
    GROUP BY category_code
), rates AS (
    SELECT g.g, CAST(f.twelve_month_variation AS DOUBLE) AS rate
    FROM groups g
    JOIN fact f ON f.category_id = g.category_id
    WHERE f.city_id = 3904 AND f.month_id = 202012 AND f.twelve_month_variation IS NOT NULL
)
SELECT o.o_custkey,
       sum(l.l_extendedprice * r.rate) / sum(l.l_extendedprice) FILTER (WHERE r.rate IS NOT NULL) AS inflation,
       coalesce(sum(l.l_extendedprice) FILTER (WHERE r.rate IS NOT NULL), 0) / sum(l.l_extendedprice) * 100 AS covered
FROM lineitem l
JOIN orders o ON o.o_orderkey = l.l_orderkey
LEFT JOIN rates r ON r.g = l.l_partkey % 9 + 1
WHERE o.o_custkey IS NOT NULL AND l.l_partkey IS NOT NULL AND l.l_extendedprice > 0 AND isfinite(l.l_extendedprice)
GROUP BY o.o_custkey

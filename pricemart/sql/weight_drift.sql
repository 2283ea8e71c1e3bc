-- Change of each category's basket weight from the calendar month just before.
SELECT cur.city_id, cur.category_id, cur.month_id, cur.month_weight, prev.month_weight AS previous,
       CAST(cur.month_weight - prev.month_weight AS DECIMAL(18, 6)) AS delta
FROM fact cur
JOIN fact prev
  ON prev.city_id = cur.city_id AND prev.category_id = cur.category_id
 AND (prev.month_id // 100) * 12 + prev.month_id % 100 = (cur.month_id // 100) * 12 + cur.month_id % 100 - 1
WHERE cur.month_weight IS NOT NULL AND prev.month_weight IS NOT NULL

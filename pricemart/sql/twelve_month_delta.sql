-- Change of the 12-month variation from the previous calendar month.
SELECT cur.city_id, cur.category_id, cur.month_id, cur.twelve_month_variation,
       prev.twelve_month_variation AS previous,
       CAST(cur.twelve_month_variation - prev.twelve_month_variation AS DECIMAL(18, 6)) AS delta
FROM fact cur
JOIN fact prev
  ON prev.city_id = cur.city_id AND prev.category_id = cur.category_id
 AND (prev.month_id // 100) * 12 + prev.month_id % 100 = (cur.month_id // 100) * 12 + cur.month_id % 100 - 1
WHERE cur.twelve_month_variation IS NOT NULL AND prev.twelve_month_variation IS NOT NULL

-- First and last month of each series, months present and months missing between.
SELECT city_id, category_id, min(month_id) AS first_month, max(month_id) AS last_month,
       CAST(count(*) AS INTEGER) AS months_present,
       CAST(((max(month_id) // 100) * 12 + max(month_id) % 100)
            - ((min(month_id) // 100) * 12 + min(month_id) % 100) + 1 - count(*) AS INTEGER) AS months_missing
FROM fact
GROUP BY city_id, category_id

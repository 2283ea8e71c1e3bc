-- Latest month with a 12-month change per series, its value and the point count.
SELECT city_id, category_id,
       max(month_date) AS month_date,
       arg_max(twelve_month_variation, month_date) AS value,
       count(*) AS points
FROM fact
WHERE twelve_month_variation IS NOT NULL
GROUP BY city_id, category_id

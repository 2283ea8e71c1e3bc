-- Weight times change over the month, divided by 100, rounded half up to six places.
SELECT month_id, city_id, category_id,
       CAST(round(month_weight * month_variation, 4) * 0.01 AS DECIMAL(18, 6)) AS contribution
FROM fact
WHERE month_weight IS NOT NULL AND month_variation IS NOT NULL

-- Spread of the areas' change over the month per category and month.
SELECT month_id, category_id, count(*) AS areas,
       min(month_variation) AS min_variation, max(month_variation) AS max_variation,
       CAST(max(month_variation) - min(month_variation) AS DECIMAL(18, 6)) AS spread
FROM fact
WHERE month_variation IS NOT NULL
GROUP BY month_id, category_id

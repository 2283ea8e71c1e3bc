-- Years stored only in part.
SELECT CAST(year("date") AS INTEGER) AS year, count(*) AS days_stored,
       CAST(make_date(CAST(year("date") AS INTEGER) + 1, 1, 1) - make_date(CAST(year("date") AS INTEGER), 1, 1) AS INTEGER) AS days_in_year
FROM calendar_days
GROUP BY year("date")
HAVING count(*) < days_in_year

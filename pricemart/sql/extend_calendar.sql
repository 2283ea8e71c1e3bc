-- The stored calendar plus every day of each year from 2020 to 2027 with no stored day.
WITH absent AS (
    SELECT y FROM generate_series(2020, 2027) g(y)
    WHERE y NOT IN (SELECT DISTINCT year("date") FROM calendar_days)
), days AS (
    SELECT CAST(d AS DATE) AS "date" FROM absent,
           generate_series(make_date(CAST(y AS INTEGER), 1, 1), make_date(CAST(y AS INTEGER), 12, 31), INTERVAL 1 DAY) s(d)
)
SELECT "date", month, month_name, month_abbr, year FROM calendar_days
UNION ALL
SELECT "date", CAST(month("date") AS INTEGER), strftime("date", '%B'), left(strftime("date", '%B'), 3),
       CAST(year("date") AS INTEGER)
FROM days

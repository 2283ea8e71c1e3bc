-- Stored stage rows of every period from 202001 to 202701, repeats kept.
SELECT * FROM raw_stage
WHERE month_id IN (
    SELECT CAST(year(d) * 100 + month(d) AS INTEGER)
    FROM generate_series(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) g(d)
)

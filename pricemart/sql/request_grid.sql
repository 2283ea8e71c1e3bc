-- One release request per stored area and period from 202001 to 202701.
WITH periods AS (
    SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS month_id
    FROM generate_series(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) g(d)
)
SELECT DISTINCT p.month_id, a.city_id,
       'https://dados.estatistica-exemplo.invalid/api/v3/agregados/8123/periodos/' || CAST(p.month_id AS VARCHAR)
       || '/variaveis/63|69|2265|66?localidades=A7[' || CAST(a.city_id AS VARCHAR) || ']&classificacao=415[all]' AS api_url
FROM areas a CROSS JOIN periods p

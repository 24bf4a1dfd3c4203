, y AS (SELECT brand, model, year, round(quantile_cont(cents, 0.5)) AS mc FROM cleaned GROUP BY brand, model, year)
SELECT o.brand, o.model, o.year,
       CAST(CAST(o.mc AS DECIMAL(14, 0)) * 0.01 AS DECIMAL(12, 2)) AS median_price,
       CAST(CAST(n.mc AS DECIMAL(14, 0)) * 0.01 AS DECIMAL(12, 2)) AS newer_median_price,
       CAST(CASE WHEN n.mc <> 0 THEN round(CAST(o.mc AS DECIMAL(20, 0)) / CAST(n.mc AS DECIMAL(20, 0)), 4) END AS DECIMAL(10, 4)) AS retention
FROM y o JOIN y n ON o.brand IS NOT DISTINCT FROM n.brand AND o.model IS NOT DISTINCT FROM n.model AND n.year = o.year + 1

, w AS (
  SELECT brand, model, CAST(date_trunc('week', parsing_date) AS DATE) AS week_start,
         count(*) AS n, round(quantile_cont(cents, 0.5)) AS mc
  FROM cleaned GROUP BY brand, model, 3
)
SELECT brand, model, week_start, CAST(n AS BIGINT) AS listings_count,
       CAST(CAST(mc AS DECIMAL(14, 0)) * 0.01 AS DECIMAL(12, 2)) AS median_price,
       CAST(CASE WHEN first_value(mc) OVER m <> 0
                 THEN round(CAST(100 * mc AS DECIMAL(20, 0)) / CAST(first_value(mc) OVER m AS DECIMAL(20, 0)), 2) END AS DECIMAL(10, 2)) AS price_index
FROM w WINDOW m AS (PARTITION BY brand, model ORDER BY week_start)

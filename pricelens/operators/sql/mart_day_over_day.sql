, d AS (
  SELECT brand, model, parsing_date, round(quantile_cont(cents, 0.5)) AS mc FROM cleaned GROUP BY brand, model, parsing_date
),
p AS (
  SELECT *, lag(parsing_date) OVER m AS prev_date, lag(mc) OVER m AS pmc
  FROM d WINDOW m AS (PARTITION BY brand, model ORDER BY parsing_date)
)
SELECT brand, model, parsing_date, prev_date,
       CAST(CAST(pmc AS DECIMAL(14, 0)) * 0.01 AS DECIMAL(12, 2)) AS prev_median,
       CAST(CAST(mc AS DECIMAL(14, 0)) * 0.01 AS DECIMAL(12, 2)) AS median_price,
       CAST(CAST(mc - pmc AS DECIMAL(14, 0)) * 0.01 AS DECIMAL(13, 2)) AS change,
       CAST(CASE WHEN pmc <> 0 THEN round(CAST(100 * (mc - pmc) AS DECIMAL(20, 0)) / CAST(pmc AS DECIMAL(20, 0)), 2) END AS DECIMAL(10, 2)) AS change_pct
FROM p WHERE prev_date IS NOT NULL

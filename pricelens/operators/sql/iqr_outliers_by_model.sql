, q AS (
  SELECT brand, model, quantile_cont(cents, 0.25) AS q1c, quantile_cont(cents, 0.75) AS q3c
  FROM cleaned GROUP BY brand, model
)
SELECT c.url, c.parsing_date, c.brand, c.model, c.price_rub,
       CAST(q.q1c / 100 AS DECIMAL(14, 4)) AS q1, CAST(q.q3c / 100 AS DECIMAL(14, 4)) AS q3,
       CASE WHEN c.cents < q.q1c - 1.5 * (q.q3c - q.q1c) THEN 'low' ELSE 'high' END AS side
FROM cleaned c JOIN q ON c.brand IS NOT DISTINCT FROM q.brand AND c.model IS NOT DISTINCT FROM q.model
WHERE c.cents < q.q1c - 1.5 * (q.q3c - q.q1c) OR c.cents > q.q3c + 1.5 * (q.q3c - q.q1c)

SELECT url, parsing_date, brand, model, old_price, price_rub AS new_price,
       CAST(CASE WHEN old_price <> 0 THEN round(100 * (old_price - price_rub) / old_price, 2) END AS DECIMAL(5, 2)) AS drop_pct
FROM (
  SELECT *, lag(price_rub) OVER (PARTITION BY url ORDER BY parsing_date) AS old_price
  FROM cleaned WHERE url IS NOT NULL
) WHERE price_rub < old_price

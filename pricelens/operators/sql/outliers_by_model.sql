, g AS (
  SELECT *, count(*) OVER w AS n, sum(cents) OVER w AS s, stddev_samp(CAST(cents AS DOUBLE)) OVER w AS sd
  FROM cleaned WINDOW w AS (PARTITION BY brand, model)
)
SELECT url, parsing_date, brand, model, price_rub,
       CAST(round((cents - s / n) / sd, 2) AS DECIMAL(12, 2)) AS z_score
FROM g
WHERE n >= 2 AND sd > 0 AND round(abs((cents - s / n) / sd), 9) > 2

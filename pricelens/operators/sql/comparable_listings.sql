, latest AS (
  SELECT url, arg_max(struct_pack(brand, model, year, mileage_km, price_rub), parsing_date) AS c
  FROM cleaned WHERE url IS NOT NULL GROUP BY url
), pairs AS (
  SELECT a.url, a.c.price_rub AS price_rub, b.url AS comparable_url, b.c.price_rub AS comparable_price,
         abs(a.c.mileage_km - b.c.mileage_km) AS mileage_diff
  FROM latest a JOIN latest b ON a.url <> b.url AND a.c.brand IS NOT DISTINCT FROM b.c.brand
    AND a.c.model IS NOT DISTINCT FROM b.c.model AND a.c.year = b.c.year
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY mileage_diff, encode(comparable_url)) AS comparable_rank FROM pairs
)
SELECT url, comparable_rank::INT AS comparable_rank, price_rub, comparable_url, comparable_price, mileage_diff::INT AS mileage_diff
FROM ranked WHERE comparable_rank <= 5

, rows_ AS (
  SELECT *, lag(price_rub) OVER (PARTITION BY url ORDER BY parsing_date) AS old_price FROM cleaned WHERE url IS NOT NULL
), urls AS (
  SELECT url, min(parsing_date) AS first_day, max(parsing_date) AS last_day,
         min(parsing_date) FILTER (price_rub < old_price) AS first_cut
  FROM rows_ GROUP BY url HAVING max(parsing_date) < (SELECT max(parsing_date) FROM cleaned)
), aged AS (
  SELECT r.url, brand, model, parsing_date, parsing_date - first_day AS age, last_day - parsing_date AS days, first_cut
  FROM rows_ r JOIN urls u ON r.url = u.url
), cuts AS (
  SELECT c.url, c.brand, c.model, any_value(c.days) AS days, avg(o.days) AS days_uncut
  FROM aged c JOIN aged o ON c.brand IS NOT DISTINCT FROM o.brand AND c.model IS NOT DISTINCT FROM o.model AND c.age = o.age
    AND (o.first_cut IS NULL OR o.parsing_date < o.first_cut)
  WHERE c.parsing_date = c.first_cut GROUP BY c.url, c.brand, c.model
)
SELECT brand, model, count(*) AS cut_listings, avg(days)::DOUBLE AS days_after_cut, avg(days_uncut)::DOUBLE AS days_uncut
FROM cuts GROUP BY brand, model

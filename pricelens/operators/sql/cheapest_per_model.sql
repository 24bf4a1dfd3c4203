SELECT brand, model, price_rank, price_rub, url, parsing_date, city FROM (
  SELECT brand, model, CAST(rank() OVER (PARTITION BY brand, model ORDER BY cents) AS BIGINT) AS price_rank,
         price_rub, url, parsing_date, city
  FROM cleaned
) WHERE price_rank <= 3

SELECT url, parsing_date, brand, model, price_rub,
       CAST(rank() OVER (PARTITION BY brand, model ORDER BY cents) AS BIGINT) AS price_rank,
       CAST(percent_rank() OVER (PARTITION BY brand, model ORDER BY cents) AS DOUBLE) AS price_percentile
FROM cleaned

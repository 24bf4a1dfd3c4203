SELECT url, parsing_date, title, price_rub, mileage_km, city,
       CAST(rank() OVER (ORDER BY cents) AS BIGINT) AS price_rank,
       CAST(percent_rank() OVER (ORDER BY cents) AS DOUBLE) AS price_percentile,
       CAST(round(CAST(price_rub AS DECIMAL(38, 10)) - CAST(sum(cents) OVER () AS DECIMAL(38, 10)) / (100 * count(*) OVER ()), 6) AS DECIMAL(18, 6)) AS deviation_from_avg
FROM cleaned

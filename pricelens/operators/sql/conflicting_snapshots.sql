SELECT listing_id, parsing_date, CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT price) AS BIGINT) AS distinct_prices
FROM (
  SELECT listing_id, url, title, year, price, mileage, city, seller_type, parsing_date, count(*) AS n
  FROM raw_listings GROUP BY ALL
) GROUP BY listing_id, parsing_date HAVING count(*) > 1

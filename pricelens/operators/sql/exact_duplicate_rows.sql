SELECT listing_id, url, parsing_date, source_file, CAST(count(*) AS BIGINT) AS copies
FROM raw_listings
GROUP BY listing_id, url, title, year, price, mileage, city, seller_type, parsing_date, source_file, landed_at
HAVING count(*) > 1

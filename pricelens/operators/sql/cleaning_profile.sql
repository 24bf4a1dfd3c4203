SELECT CAST(count(*) AS BIGINT) AS total_cleaned,
       CAST(count(DISTINCT city) AS BIGINT) AS unique_cities,
       CAST(count(DISTINCT seller_type) AS BIGINT) AS unique_seller_types
FROM cleaned

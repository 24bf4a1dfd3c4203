SELECT CAST(floor(cents / 10000000) * 100000 AS BIGINT) AS bucket_start, CAST(count(*) AS BIGINT) AS listings_count
FROM cleaned GROUP BY 1

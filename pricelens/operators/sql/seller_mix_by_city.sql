, counts AS (SELECT city, seller_type, count(*) AS n FROM cleaned GROUP BY city, seller_type)
SELECT city, seller_type, CAST(n AS BIGINT) AS listings_count,
       CAST(CAST((2 * 10000 * n + sum(n) OVER (PARTITION BY city)) // (2 * sum(n) OVER (PARTITION BY city)) AS DECIMAL(10, 0)) * 0.01 AS DECIMAL(5, 2)) AS share
FROM counts

, counts AS (SELECT parsing_date, brand, count(*) AS n, sum(cents) AS s FROM cleaned GROUP BY parsing_date, brand)
SELECT parsing_date, brand, CAST(n AS BIGINT) AS listings_count,
       CAST(CAST((2 * 10000 * n + sum(n) OVER (PARTITION BY parsing_date)) // (2 * sum(n) OVER (PARTITION BY parsing_date)) AS DECIMAL(10, 0)) * 0.01 AS DECIMAL(5, 2)) AS share,
       CAST(CAST((2 * s + n) // (2 * n) AS DECIMAL(14, 0)) * 0.01 AS DECIMAL(12, 2)) AS avg_price
FROM counts

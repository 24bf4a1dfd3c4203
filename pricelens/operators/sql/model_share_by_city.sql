, counts AS (SELECT city, brand, model, count(*) AS n FROM cleaned GROUP BY city, brand, model)
SELECT city, brand, model, CAST(n AS BIGINT) AS listings_count,
       CAST(CAST((2 * 10000 * n + sum(n) OVER (PARTITION BY city)) // (2 * sum(n) OVER (PARTITION BY city)) AS DECIMAL(10, 0)) * 0.01 AS DECIMAL(5, 2)) AS share,
       CAST(rank() OVER (PARTITION BY city ORDER BY n DESC) AS BIGINT) AS rank_in_city
FROM counts

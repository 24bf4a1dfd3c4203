, per_city AS (
  SELECT city, count(*) AS n,
         (2 * sum(cents) + count(*)) // (2 * count(*)) AS avg_cents,
         (2 * sum(mileage_km) + count(*)) // (2 * count(*)) AS avg_mileage
  FROM cleaned GROUP BY city
)
SELECT city, CAST(n AS BIGINT) AS listings_count,
       CAST(CAST(avg_cents AS DECIMAL(14, 0)) * 0.01 AS DECIMAL(12, 2)) AS avg_price,
       CAST(avg_mileage AS INTEGER) AS avg_mileage,
       CAST(CAST((2 * 10000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS DECIMAL(10, 0)) * 0.01 AS DECIMAL(5, 2)) AS market_share,
       CAST(rank() OVER (ORDER BY avg_cents DESC) AS BIGINT) AS price_rank
FROM per_city

SELECT CAST(count(*) AS BIGINT) AS row_count,
       CAST(min(v) AS DECIMAL(20, 2)) AS min_price,
       CAST(max(v) AS DECIMAL(20, 2)) AS max_price,
       CAST(CAST(CASE WHEN sum(u) >= 0 THEN (2 * sum(u) + count(u) * 100000000) // (2 * count(u) * 100000000)
                      ELSE -((2 * -sum(u) + count(u) * 100000000) // (2 * count(u) * 100000000)) END
                 AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2)) AS avg_price
FROM (
  SELECT v, CAST(v * 10000000000 AS HUGEINT) AS u
  FROM (
    SELECT CASE WHEN regexp_full_match(replace(price, ' ', ''), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(replace(price, ' ', '') AS DECIMAL(38, 10)) END AS v
    FROM raw_listings
  )
)

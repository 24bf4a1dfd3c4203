, s AS (SELECT * FROM tracked_searches WHERE is_active),
m AS (
  SELECT s.search_id, c.cents, c.price_rub, c.mileage_km
  FROM s JOIN cleaned c
    ON lower(trim(c.brand)) = lower(trim(s.brand))
   AND regexp_replace(c.model, ',$', '') = s.model
   AND (s.region IS NULL OR c.city = s.region)
   AND c.year >= s.min_year AND (s.max_year IS NULL OR c.year <= s.max_year)
)
SELECT search_id, CAST(count(*) AS BIGINT) AS listings_count,
       CAST(CAST((2 * sum(cents) + count(*)) // (2 * count(*)) AS DECIMAL(14, 0)) * 0.01 AS DECIMAL(12, 2)) AS avg_price,
       CAST(CAST(round(quantile_cont(cents, 0.5)) AS DECIMAL(14, 0)) * 0.01 AS DECIMAL(12, 2)) AS median_price,
       CAST(min(price_rub) AS DECIMAL(12, 2)) AS min_price, CAST(max(price_rub) AS DECIMAL(12, 2)) AS max_price,
       CAST((2 * sum(mileage_km) + count(*)) // (2 * count(*)) AS INTEGER) AS avg_mileage_km
FROM m GROUP BY search_id

, early AS (
  SELECT v.* FROM valid v
  WHERE EXISTS (
    SELECT 1 FROM raw_listings r
    WHERE r.landed_at < v.pdate + INTERVAL 32 HOUR AND r.listing_id = v.listing_id AND r.parsing_date = v.parsing_date
      AND r.price = v.price AND r.year = v.year AND r.mileage = v.mileage AND r.url IS NOT DISTINCT FROM v.url
      AND r.title IS NOT DISTINCT FROM v.title AND r.city IS NOT DISTINCT FROM v.city AND r.seller_type IS NOT DISTINCT FROM v.seller_type)
  QUALIFY url IS NULL OR count(*) OVER (PARTITION BY url, pdate) = 1
), states AS (
  SELECT 'first' AS state, pdate AS parsing_date, brand, model, CAST(floor(pv * 100 + 0.5) AS BIGINT) AS cents FROM early
  UNION ALL SELECT 'final', parsing_date, brand, model, cents FROM cleaned
), compared AS (
  SELECT parsing_date, brand, model,
    count(*) FILTER (state = 'first') AS first_count, count(*) FILTER (state = 'final') AS final_count,
    CAST(CAST(round(quantile_cont(cents, 0.5) FILTER (state = 'first')) AS DECIMAL(14, 0)) * 0.01 AS DECIMAL(12, 2)) AS first_median,
    CAST(CAST(round(quantile_cont(cents, 0.5) FILTER (state = 'final')) AS DECIMAL(14, 0)) * 0.01 AS DECIMAL(12, 2)) AS final_median
  FROM states GROUP BY parsing_date, brand, model
)
SELECT *, CAST(final_median - first_median AS DECIMAL(13, 2)) AS median_change FROM compared
WHERE first_count <> final_count OR first_median IS DISTINCT FROM final_median

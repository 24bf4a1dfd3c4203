SELECT brand, model, CAST(floor(mileage_km / 50000) * 50000 AS INTEGER) AS band_start,
       CAST(count(*) AS BIGINT) AS listings_count,
       CAST(CAST((2 * sum(cents) + count(*)) // (2 * count(*)) AS DECIMAL(14, 0)) * 0.01 AS DECIMAL(12, 2)) AS avg_price,
       CAST(CAST(round(quantile_cont(cents, 0.5)) AS DECIMAL(14, 0)) * 0.01 AS DECIMAL(12, 2)) AS median_price
FROM cleaned GROUP BY brand, model, 3

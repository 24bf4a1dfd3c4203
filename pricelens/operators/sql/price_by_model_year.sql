SELECT brand, model, year,
       CAST(count(*) AS BIGINT) AS listings_count,
       CAST(CAST((2 * sum(cents) + count(*)) // (2 * count(*)) AS DECIMAL(14, 0)) * 0.01 AS DECIMAL(12, 2)) AS avg_price,
       CAST(CAST(round(quantile_cont(cents, 0.5)) AS DECIMAL(14, 0)) * 0.01 AS DECIMAL(12, 2)) AS median_price,
       CAST(min(price_rub) AS DECIMAL(12, 2)) AS min_price,
       CAST(max(price_rub) AS DECIMAL(12, 2)) AS max_price,
       CAST((2 * sum(mileage_km) + count(*)) // (2 * count(*)) AS INTEGER) AS avg_mileage_km
FROM cleaned
GROUP BY brand, model, year

, per_file AS (
  SELECT source_file, min(landed_at) AS landed_at, count(*) AS rows FROM raw_listings GROUP BY source_file
),
distinct_rows AS (
  SELECT DISTINCT source_file, listing_id, url, title, year, price, mileage, city, seller_type, parsing_date FROM raw_listings
),
checked AS (
  SELECT source_file,
    CASE WHEN price IS NOT NULL AND price <> '' AND year IS NOT NULL AND year <> '' AND mileage IS NOT NULL AND mileage <> ''
          AND regexp_full_match(replace(price, ' ', ''), '-?[0-9]+(\.[0-9]+)?')
          AND regexp_full_match(year, ' *-?[0-9]+ *') AND regexp_full_match(mileage, ' *-?[0-9]+ *')
          AND regexp_full_match(parsing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(parsing_date AS DATE) IS NOT NULL
          AND TRY_CAST(replace(price, ' ', '') AS DECIMAL(38, 10)) > 0 AND TRY_CAST(replace(price, ' ', '') AS DECIMAL(38, 10)) < 10000000
          AND TRY_CAST(trim(year) AS BIGINT) BETWEEN 1990 AND 2024
          AND TRY_CAST(trim(mileage) AS BIGINT) >= 0 AND TRY_CAST(trim(mileage) AS BIGINT) < 1000000
          AND coalesce(length(split_part(title, ' ', 1)) <= 50, true) AND coalesce(length(split_part(title, ' ', 2)) <= 50, true)
          AND coalesce(length(seller_type) <= 50, true) AND coalesce(length(city) <= 100, true)
         THEN CAST(floor(TRY_CAST(replace(price, ' ', '') AS DECIMAL(38, 10)) * 100 + 0.5) AS BIGINT) END AS valid_cents
  FROM distinct_rows
)
SELECT f.source_file, f.landed_at, CAST(f.rows AS BIGINT) AS rows, CAST(c.n AS BIGINT) AS distinct_rows,
       CAST(c.v AS BIGINT) AS valid_rows,
       CAST(CAST(c.lo AS DECIMAL(14, 0)) * 0.01 AS DECIMAL(12, 2)) AS min_price,
       CAST(CAST(c.hi AS DECIMAL(14, 0)) * 0.01 AS DECIMAL(12, 2)) AS max_price
FROM per_file f JOIN (
  SELECT source_file, count(*) AS n, count(valid_cents) AS v, min(valid_cents) AS lo, max(valid_cents) AS hi
  FROM checked GROUP BY source_file
) c USING (source_file)

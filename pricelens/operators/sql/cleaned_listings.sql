-- Cleaned listing rows, written independently of the Spark code for DuckDB.
-- Prices are whole cents (cents); money is rounded half away from zero.
raw9 AS (
  SELECT DISTINCT listing_id, url, title, year, price, mileage, city, seller_type, parsing_date
  FROM raw_listings
),
parsed AS (
  SELECT *,
    replace(price, ' ', '') AS pt,
    CASE WHEN regexp_full_match(parsing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(parsing_date AS DATE) END AS pdate,
    split_part(title, ' ', 1) AS brand,
    split_part(title, ' ', 2) AS model
  FROM raw9
  WHERE price IS NOT NULL AND price <> '' AND year IS NOT NULL AND year <> ''
    AND mileage IS NOT NULL AND mileage <> ''
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(pt, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(pt AS DECIMAL(38, 10)) END AS pv,
    CASE WHEN regexp_full_match(year, ' *-?[0-9]+ *') THEN TRY_CAST(trim(year) AS BIGINT) END AS yv,
    CASE WHEN regexp_full_match(mileage, ' *-?[0-9]+ *') THEN TRY_CAST(trim(mileage) AS BIGINT) END AS mv
  FROM parsed
),
valid AS (
  SELECT * FROM typed
  WHERE pv > 0 AND pv < 10000000 AND yv BETWEEN 1990 AND 2024 AND mv >= 0 AND mv < 1000000
    AND pdate IS NOT NULL
    AND coalesce(length(brand) <= 50, true) AND coalesce(length(model) <= 50, true)
    AND coalesce(length(seller_type) <= 50, true) AND coalesce(length(city) <= 100, true)
),
cleaned AS (
  SELECT pdate AS parsing_date, url, title, brand, model, CAST(yv AS INTEGER) AS year,
         CAST(floor(pv * 100 + 0.5) AS BIGINT) AS cents,
         CAST(CAST(floor(pv * 100 + 0.5) AS DECIMAL(14, 0)) * 0.01 AS DECIMAL(12, 2)) AS price_rub,
         CAST(mv AS INTEGER) AS mileage_km, city, seller_type
  FROM valid
  QUALIFY url IS NULL OR count(*) OVER (PARTITION BY url, pdate) = 1
)

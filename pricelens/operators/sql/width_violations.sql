, in_range AS (
  SELECT * FROM typed
  WHERE pv > 0 AND pv < 10000000 AND yv BETWEEN 1990 AND 2024 AND mv >= 0 AND mv < 1000000 AND pdate IS NOT NULL
)
SELECT listing_id, url, pdate AS parsing_date, 'brand' AS column_name, CAST(length(brand) AS INTEGER) AS length FROM in_range WHERE length(brand) > 50
UNION ALL SELECT listing_id, url, pdate, 'model', CAST(length(model) AS INTEGER) FROM in_range WHERE length(model) > 50
UNION ALL SELECT listing_id, url, pdate, 'seller_type', CAST(length(seller_type) AS INTEGER) FROM in_range WHERE length(seller_type) > 50
UNION ALL SELECT listing_id, url, pdate, 'city', CAST(length(city) AS INTEGER) FROM in_range WHERE length(city) > 100

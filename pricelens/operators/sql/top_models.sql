SELECT brand, model, listings_count, rank FROM (
  SELECT brand, model, CAST(count(*) AS BIGINT) AS listings_count,
         CAST(rank() OVER (ORDER BY count(*) DESC) AS BIGINT) AS rank
  FROM cleaned GROUP BY brand, model
) WHERE rank <= 10

, kinds AS (
  SELECT *, CASE lower(trim(seller_type)) WHEN 'дилер' THEN 'dealer' WHEN 'частный продавец' THEN 'private' END AS kind
  FROM cleaned
),
med AS (
  SELECT brand, model,
         count(*) FILTER (WHERE kind = 'dealer') AS dealer_rows,
         count(*) FILTER (WHERE kind = 'private') AS private_rows,
         round(quantile_cont(cents, 0.5) FILTER (WHERE kind = 'dealer')) AS dc,
         round(quantile_cont(cents, 0.5) FILTER (WHERE kind = 'private')) AS pc
  FROM kinds GROUP BY brand, model
)
SELECT brand, model, CAST(dealer_rows AS BIGINT) AS dealer_rows, CAST(private_rows AS BIGINT) AS private_rows,
       CAST(CAST(dc AS DECIMAL(14, 0)) * 0.01 AS DECIMAL(12, 2)) AS dealer_median,
       CAST(CAST(pc AS DECIMAL(14, 0)) * 0.01 AS DECIMAL(12, 2)) AS private_median,
       CAST(CASE WHEN pc <> 0 THEN round(CAST(100 * (dc - pc) AS DECIMAL(20, 0)) / CAST(pc AS DECIMAL(20, 0)), 2) END AS DECIMAL(10, 2)) AS premium_pct
FROM med WHERE dealer_rows > 0 AND private_rows > 0

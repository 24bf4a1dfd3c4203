SELECT url, min(parsing_date) AS first_seen, max(parsing_date) AS last_seen,
       CAST(max(parsing_date) - min(parsing_date) + 1 AS INTEGER) AS days_listed,
       CAST(count(*) AS BIGINT) AS n_snapshots,
       arg_min(price_rub, parsing_date) AS first_price,
       arg_max(price_rub, parsing_date) AS last_price,
       max(parsing_date) = (SELECT max(parsing_date) FROM cleaned) AS still_listed
FROM cleaned WHERE url IS NOT NULL GROUP BY url

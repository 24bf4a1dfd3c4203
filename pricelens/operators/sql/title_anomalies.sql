SELECT kind, CAST(n AS BIGINT) AS n_rows FROM (
  SELECT count(*) FILTER (WHERE title IS NULL) AS "null",
         count(*) FILTER (WHERE title = '') AS "empty",
         count(*) FILTER (WHERE title <> '' AND NOT regexp_matches(title, ', [0-9]{4}$')) AS no_year,
         count(*) FILTER (WHERE contains(title, '  ')) AS double_space,
         count(*) FILTER (WHERE length(title) > 200) AS long,
         count(*) FILTER (WHERE regexp_matches(title, ', [0-9]{4}$') AND regexp_full_match(trim(year), '[0-9]{4}')
                          AND right(title, 4) <> trim(year)) AS year_mismatch
  FROM raw_listings
) UNPIVOT (n FOR kind IN ("null", "empty", no_year, double_space, long, year_mismatch))

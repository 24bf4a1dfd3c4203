SELECT city_key, CAST(count(DISTINCT city) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS n_rows
FROM (SELECT city, lower(regexp_replace(city, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS city_key
      FROM raw_listings WHERE city IS NOT NULL)
GROUP BY city_key HAVING count(DISTINCT city) > 1

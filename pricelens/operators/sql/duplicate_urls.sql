SELECT url, pdate AS parsing_date, CAST(count(*) AS BIGINT) AS n_rows
FROM valid WHERE url IS NOT NULL GROUP BY url, pdate HAVING count(*) > 1

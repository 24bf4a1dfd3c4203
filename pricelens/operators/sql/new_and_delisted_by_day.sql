, life AS (SELECT url, min(parsing_date) AS f, max(parsing_date) AS l FROM cleaned WHERE url IS NOT NULL GROUP BY url)
SELECT d.parsing_date, CAST(d.active AS BIGINT) AS active,
       CAST(coalesce(nf.n, 0) AS BIGINT) AS new_listings, CAST(coalesce(nl.n, 0) AS BIGINT) AS last_day_listings
FROM (SELECT parsing_date, count(DISTINCT url) AS active FROM cleaned WHERE url IS NOT NULL GROUP BY 1) d
LEFT JOIN (SELECT f, count(*) AS n FROM life GROUP BY f) nf ON nf.f = d.parsing_date
LEFT JOIN (SELECT l, count(*) AS n FROM life GROUP BY l) nl ON nl.l = d.parsing_date

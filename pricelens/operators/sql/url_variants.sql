SELECT listing_id, CAST(count(*) AS BIGINT) AS n_urls, list_sort(list(url)) AS urls
FROM (SELECT DISTINCT listing_id, url FROM raw_listings WHERE url IS NOT NULL)
GROUP BY listing_id HAVING count(*) > 1

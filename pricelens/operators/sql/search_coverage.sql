, s AS (SELECT * FROM tracked_searches WHERE is_active),
m AS (
  SELECT s.search_id, s.listings_target, c.url, c.parsing_date
  FROM s JOIN cleaned c
    ON lower(trim(c.brand)) = lower(trim(s.brand))
   AND regexp_replace(c.model, ',$', '') = s.model
   AND (s.region IS NULL OR c.city = s.region)
   AND c.year >= s.min_year AND (s.max_year IS NULL OR c.year <= s.max_year)
),
days AS (SELECT search_id, parsing_date, count(*) >= any_value(listings_target) AS ok FROM m GROUP BY 1, 2)
SELECT s.search_id,
       CAST((SELECT count(*) FROM m WHERE m.search_id = s.search_id) AS BIGINT) AS matched_rows,
       CAST((SELECT count(DISTINCT url) FROM m WHERE m.search_id = s.search_id) AS BIGINT) AS matched_urls,
       CAST((SELECT count(*) FROM days WHERE days.search_id = s.search_id AND ok) AS BIGINT) AS days_meeting_target
FROM s

SELECT source_file, min(CAST(landed_at AS DATE)) AS landed_day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE d < CAST(landed_at AS DATE)) AS BIGINT) AS late_rows,
       CAST(max(CAST(landed_at AS DATE) - d) FILTER (WHERE d < CAST(landed_at AS DATE)) AS INTEGER) AS max_lag_days
FROM (SELECT *, CASE WHEN regexp_full_match(parsing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(parsing_date AS DATE) END AS d
      FROM raw_listings)
GROUP BY source_file

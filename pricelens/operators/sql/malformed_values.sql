SELECT listing_id, url, title, year, price, mileage, city, seller_type, parsing_date,
       CASE WHEN NOT regexp_full_match(pt, '-?[0-9]+(\.[0-9]+)?') THEN 'price'
            WHEN NOT regexp_full_match(year, ' *-?[0-9]+ *') THEN 'year'
            WHEN NOT regexp_full_match(mileage, ' *-?[0-9]+ *') THEN 'mileage'
            WHEN pdate IS NULL THEN 'parsing_date' END AS reason
FROM parsed
WHERE NOT regexp_full_match(pt, '-?[0-9]+(\.[0-9]+)?') OR NOT regexp_full_match(year, ' *-?[0-9]+ *')
   OR NOT regexp_full_match(mileage, ' *-?[0-9]+ *') OR pdate IS NULL

SELECT feed_partition, msg_offset, CAST(count(*) AS BIGINT) AS copies
FROM listing_feed GROUP BY feed_partition, msg_offset HAVING count(*) > 1

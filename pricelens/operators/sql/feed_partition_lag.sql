SELECT feed_partition, CAST(count(DISTINCT msg_offset) AS BIGINT) AS messages, min(msg_offset) AS min_offset,
       max(msg_offset) AS max_offset, CAST(max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS BIGINT) AS missing_offsets,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM listing_feed GROUP BY feed_partition

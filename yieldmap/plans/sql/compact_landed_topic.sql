SELECT timezone('UTC', msg_time)::DATE AS msg_day, topic, msg_partition, count(*) AS record_count,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM rental_topic GROUP BY ALL

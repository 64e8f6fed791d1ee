WITH records AS (
    SELECT topic, msg_partition, msg_offset,
           msg_offset - lag(msg_offset) OVER arrival - 1 AS skipped,
           max(epoch_us(msg_time)) OVER arrival - epoch_us(msg_time) AS lag_us,
           msg_value IS NOT NULL
               AND row_number() OVER (PARTITION BY topic, msg_partition, msg_key, msg_value ORDER BY msg_offset) > 1 AS is_resent
    FROM rental_topic
    WINDOW arrival AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT topic, msg_partition, count(*) AS record_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (skipped > 0) AS gap_count, coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (is_resent) AS resent, count(*) FILTER (lag_us > 0) AS late_count, max(lag_us) / 1e6 AS max_late_seconds
FROM records GROUP BY ALL

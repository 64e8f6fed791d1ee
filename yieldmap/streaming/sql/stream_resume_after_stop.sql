WITH records AS (
    SELECT *, run_no > 1 OR msg_time < TIMESTAMPTZ '2025-07-01 00:00:00+00' AS has_landed
    FROM rental_topic, unnest([1, 2, 3]) AS runs(run_no)
)
SELECT run_no, topic, msg_partition, count(*) FILTER (has_landed) AS landed, landed AS distinct_offsets,
       coalesce(sum(octet_length(msg_value)) FILTER (has_landed), 0)::BIGINT AS value_bytes
FROM records GROUP BY run_no, topic, msg_partition

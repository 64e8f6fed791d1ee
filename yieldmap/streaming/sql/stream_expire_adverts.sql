WITH arrivals AS (
    SELECT *, date_trunc('week', timezone('UTC', max(msg_time) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset))) AS week
    FROM rental_topic WHERE msg_key IS NOT NULL
),
cutoffs AS (
    SELECT week,
           max(max(msg_time)) OVER (ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 HOUR AS earlier,
           max(max(msg_time)) OVER () - INTERVAL 1 HOUR AS latest
    FROM arrivals GROUP BY week
),
judged AS (SELECT *, coalesce(msg_time <= earlier, false) AS is_late FROM arrivals JOIN cutoffs USING (week)),
followed AS (
    SELECT *, if(is_late, NULL, msg_time + INTERVAL 168 HOUR) AS expires_at,
           lead(msg_time) OVER (PARTITION BY msg_key, is_late ORDER BY msg_time, topic, msg_partition, msg_offset) AS next_time
    FROM judged
)
SELECT topic, msg_partition, msg_offset, decode(msg_key) AS advert_key,
       CASE WHEN is_late THEN 'late'
            WHEN msg_value IS NULL OR next_time <= expires_at THEN NULL
            WHEN expires_at < latest THEN 'expired'
            WHEN next_time IS NULL THEN 'live'
       END AS status,
       msg_time, expires_at
FROM followed
WHERE status IS NOT NULL

WITH records AS (
    SELECT *, msg_time > lag(msg_time) OVER (PARTITION BY msg_key ORDER BY msg_time) + INTERVAL 168 HOUR AS is_break
    FROM rental_topic WHERE msg_key IS NOT NULL
),
spells AS (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY msg_key ORDER BY msg_time) AS spell FROM records)
SELECT decode(msg_key) AS advert_key, min(msg_time) AS first_time, max(msg_time) AS last_time,
       count(*) AS record_count, count(*) - count(msg_value) AS withdrawal_count
FROM spells GROUP BY msg_key, spell

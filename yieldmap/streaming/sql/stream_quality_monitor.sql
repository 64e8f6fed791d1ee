SELECT timezone('UTC', msg_time)::DATE AS msg_day, count(*) AS record_count,
       count(*) FILTER (status = 'withdrawn') AS withdrawn, count(*) FILTER (status = 'malformed') AS malformed,
       count(*) FILTER (NOT is_full) AS bad_postcode, count(*) FILTER (status = 'ok' AND rent_no IS NULL) AS no_rent,
       count(*) FILTER (crawled_at < msg_time - INTERVAL 1 HOUR) AS delayed
FROM topic_records GROUP BY ALL

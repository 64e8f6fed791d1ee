SELECT left(code, 4) AS sector,
       timezone('UTC', date_trunc('day', timezone('UTC', crawled_at)) - to_days(back::INT)) AS window_start,
       count(*) AS document_count, avg(rent_no) AS avg_rent, max(rent_no) AS max_rent
FROM topic_records, range(7) AS days(back)
WHERE is_full AND rent_no IS NOT NULL AND crawled_at IS NOT NULL
GROUP BY ALL

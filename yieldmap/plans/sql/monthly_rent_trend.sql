WITH rents AS (
    SELECT sector, date_trunc('month', timezone('UTC', crawled_at))::DATE AS month_start, rent_no
    FROM rental_rows WHERE is_full AND rent_no IS NOT NULL AND crawled_at IS NOT NULL
),
months AS (SELECT sector, month_start, count(*) AS row_count, avg(rent_no) AS avg_rent FROM rents GROUP BY ALL)
SELECT *,
       avg_rent / (SELECT nullif(avg(rent_no), 0) FROM rents r
                   WHERE r.sector = m.sector AND r.month_start = m.month_start - INTERVAL 1 MONTH) AS growth_factor,
       (SELECT avg(rent_no) FROM rents r
        WHERE r.sector = m.sector AND r.month_start BETWEEN m.month_start - INTERVAL 2 MONTH AND m.month_start) AS avg_rent_3m
FROM months m

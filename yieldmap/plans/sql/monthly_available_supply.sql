WITH offers AS (
    SELECT sector, rental_id, try_strptime(availability[:10], '%d-%m-%Y') AS first_day,
           try_strptime(replace(availability[14:], 'open-ended', '31-12-9999'), '%d-%m-%Y') AS last_day
    FROM rental_rows
    WHERE is_full AND rental_id IS NOT NULL
      AND regexp_full_match(availability, '\d\d-\d\d-\d{4} - (\d\d-\d\d-\d{4}|open-ended)')
)
SELECT sector, m::DATE AS month_start, count(DISTINCT rental_id) AS advert_count,
       count(DISTINCT rental_id) FILTER (first_day >= m) AS starting_count
FROM offers JOIN range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) AS months(m)
  ON first_day < m + INTERVAL 1 MONTH AND last_day >= m
WHERE first_day <= last_day
GROUP BY ALL

WITH incomes AS (
    SELECT code, income,
           CASE room_type WHEN 'Entire home/apt' THEN 1 WHEN 'Private room' THEN 2 WHEN 'Shared room' THEN 3 ELSE 4 END AS kind
    FROM listing_rows WHERE is_full AND is_kept AND income IS NOT NULL
)
SELECT code AS postal_code,
       count(*) FILTER (kind = 1) AS entire_count, avg(income) FILTER (kind = 1) AS entire_avg,
       count(*) FILTER (kind = 2) AS private_count, avg(income) FILTER (kind = 2) AS private_avg,
       count(*) FILTER (kind = 3) AS shared_count, avg(income) FILTER (kind = 3) AS shared_avg,
       count(*) FILTER (kind = 4) AS other_count, avg(income) FILTER (kind = 4) AS other_avg
FROM incomes GROUP BY code

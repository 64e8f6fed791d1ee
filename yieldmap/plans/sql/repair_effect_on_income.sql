SELECT repaired AS postal_code, count(*) FILTER (is_full) AS count_before, count(*) AS count_after,
       avg(income) FILTER (is_full) AS avg_before, avg(income) AS avg_after
FROM repaired_listings
WHERE NOT is_delivered AND is_kept AND repaired IS NOT NULL
GROUP BY repaired

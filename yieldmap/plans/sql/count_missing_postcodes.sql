SELECT 'rental' AS market, count(*) AS row_count, count(*) - count(postal_code) AS null_count,
       count(*) FILTER (postal_code = '') AS empty_count, avg((postal_code IS NULL)::INT) AS null_share
FROM rentals
UNION ALL
SELECT 'listing', count(*), count(*) - count(zipcode), count(*) FILTER (zipcode = ''), avg((zipcode IS NULL)::INT)
FROM listings

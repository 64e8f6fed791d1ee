SELECT unnest(['not_empty', 'rental_average_not_null', 'listing_average_not_null']) AS check_name,
       count(*) AS rows_checked,
       unnest([(count(*) = 0)::BIGINT, count(*) - count(avg_rental_income), count(*) - count(avg_listing_income)])
           AS violations,
       violations = 0 AS passed
FROM published_comparison

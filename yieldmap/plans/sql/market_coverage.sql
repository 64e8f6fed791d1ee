SELECT postal_code,
       CASE WHEN listing_count = 0 THEN 'rental_only' WHEN rental_count = 0 THEN 'listing_only' ELSE 'both' END AS coverage,
       rental_count, listing_count, avg_rental_income, avg_listing_income
FROM stated_comparison

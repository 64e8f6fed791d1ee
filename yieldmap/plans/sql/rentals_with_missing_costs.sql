SELECT crawl_id, 'rent' AS column_name, rent AS raw_text, postal_code FROM rental_rows WHERE rent_no IS NULL
UNION ALL
SELECT crawl_id, 'additional_costs_raw', additional_costs_raw, postal_code FROM rental_rows WHERE additional_no IS NULL
UNION ALL
SELECT crawl_id, 'registration_cost', registration_cost, postal_code FROM rental_rows WHERE registration_no IS NULL

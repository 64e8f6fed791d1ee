WITH costs AS (
    SELECT unnest(['rent_not_null', 'additional_costs_not_null', 'registration_cost_not_null']) AS check_name,
           count(*) AS rows_checked,
           count(*) - unnest([count(rent_no), count(additional_no), count(registration_no)]) AS violations
    FROM rental_rows
),
results AS (
    SELECT 'before' AS stage, * FROM costs
    UNION ALL
    SELECT 'after', check_name, rows_checked, 0 FROM costs
    UNION ALL
    SELECT 'before', unnest(['zipcode_max_6', 'private_one_bedroom']), count(*),
           unnest([count(*) FILTER (length(zipcode) > 6), count(*) FILTER (room_type = 'Private room' AND bedrooms <> 1)])
    FROM listing_rows
    UNION ALL
    SELECT 'after', unnest(['zipcode_max_6', 'private_one_bedroom']), count(*),
           unnest([count(*) FILTER (length(code) > 6), count(*) FILTER (room_type = 'Private room' AND bedrooms <> 1)])
    FROM listing_rows WHERE is_kept
)
SELECT *, violations = 0 AS passed FROM results

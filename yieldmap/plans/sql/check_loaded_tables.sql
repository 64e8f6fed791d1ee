WITH results AS (
    SELECT 'rentals_not_empty' AS check_name, count(*) AS rows_checked, (count(*) = 0)::BIGINT AS violations FROM rentals
    UNION ALL
    SELECT 'listings_not_empty', count(*), (count(*) = 0)::BIGINT FROM listings
    UNION ALL
    SELECT 'id_is_text', count(*), (typeof(min(_id[1])) <> 'VARCHAR')::BIGINT FROM rentals
    UNION ALL
    SELECT 'has_digit_' || unnest(['rent', 'additional_costs_raw', 'registration_cost', 'deposit', 'area_sqm', 'match_capacity']),
           count(*),
           unnest([count(*) FILTER (rent !~ '(?s).*[0-9].*'), count(*) FILTER (additional_costs_raw !~ '(?s).*[0-9].*'),
                   count(*) FILTER (registration_cost !~ '(?s).*[0-9].*'), count(*) FILTER (deposit !~ '(?s).*[0-9].*'),
                   count(*) FILTER (area_sqm !~ '(?s).*[0-9].*'), count(*) FILTER (match_capacity !~ '(?s).*[0-9].*')])
    FROM rentals
)
SELECT *, violations = 0 AS passed FROM results

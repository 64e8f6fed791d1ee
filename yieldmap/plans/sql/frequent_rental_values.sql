SELECT column_name, field_value, count(*) AS count_estimate
FROM rentals UNPIVOT (
    field_value FOR column_name IN (
        postal_code, rent, additional_costs_raw, registration_cost, deposit, area_sqm, match_capacity, availability
    )
)
GROUP BY ALL
HAVING count(*) * 100 >= (SELECT count(*) FROM rentals)

WITH cells AS (
    SELECT column_name, regexp_replace(cell, '[0-9]+', '9', 'g') AS shape,
           try_cast(regexp_extract(cell, '[0-9]+') AS DOUBLE) AS amount
    FROM rentals UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (rent, additional_costs_raw, registration_cost, deposit, area_sqm, match_capacity)
    )
)
SELECT column_name, shape, count(*) AS row_count, count(*) / (SELECT count(*) FROM rentals) AS share,
       coalesce(len(regexp_extract_all(shape, '9')), 0)::INT AS digit_runs,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM cells GROUP BY column_name, shape

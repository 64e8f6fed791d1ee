SELECT crawl_id, rental_id, code AS postal_code, area_no AS area_sqm,
       try_cast(regexp_extract(match_capacity, '[0-9]+') AS DOUBLE) AS match_capacity, availability,
       coalesce(rent_no, 0) AS rent, coalesce(additional_no, 0) AS additional_costs,
       coalesce(registration_no, 0) AS registration_cost,
       try_cast(regexp_extract(deposit, '[0-9]+') AS DOUBLE) AS deposit
FROM rental_rows

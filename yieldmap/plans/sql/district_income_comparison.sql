WITH first_addresses AS (
    FROM address_points WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY postcode ORDER BY point_id) = 1
),
incomes AS (
    SELECT latitude, longitude, income AS rental, NULL AS listing FROM rental_rows JOIN first_addresses ON postcode = code
    UNION ALL
    SELECT latitude, longitude, NULL, income FROM listing_rows WHERE is_kept AND income IS NOT NULL
)
SELECT district_code, count(rental) AS rental_count, avg(rental) AS avg_rental_income,
       count(listing) AS listing_count, avg(listing) AS avg_listing_income
FROM incomes JOIN point_districts USING (latitude, longitude)
GROUP BY district_code

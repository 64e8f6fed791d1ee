WITH lets AS (
    SELECT code, avg(12 * income) AS yearly_rental_income FROM rental_rows WHERE is_full GROUP BY code
),
stays AS (
    SELECT code, avg(booked_nights * income) AS yearly_listing_income
    FROM listing_rows JOIN listing_details USING (listing_id)
    WHERE is_full AND is_kept AND booked_nights BETWEEN 0 AND 365 AND income IS NOT NULL
    GROUP BY code
)
SELECT row_number() OVER (ORDER BY greatest(yearly_rental_income, yearly_listing_income) DESC, code) AS rank_no,
       code AS postal_code,
       if(yearly_listing_income > yearly_rental_income, 'listing', 'rental') AS best_use,
       yearly_rental_income, yearly_listing_income
FROM lets JOIN stays USING (code)

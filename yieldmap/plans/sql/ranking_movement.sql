WITH r AS (
    SELECT code AS postal_code, avg(income) AS avg_rental_income
    FROM (SELECT code, income FROM rental_rows UNION ALL SELECT code, income FROM line_documents) GROUP BY ALL
),
l AS (SELECT repaired AS postal_code, avg(income) AS avg_listing_income FROM repaired_listings WHERE is_kept GROUP BY ALL),
earlier AS (
    SELECT postal_code, row_number() OVER (ORDER BY avg_listing_income DESC NULLS LAST, postal_code) AS previous_rank_no
    FROM published_comparison
),
earlier_incomes AS (
    SELECT postal_code, max(avg_income) FILTER (market = 'rental') AS previous_rental_income,
           max(avg_income) FILTER (market = 'listing') AS previous_listing_income
    FROM published_averages GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY avg_listing_income DESC NULLS LAST, postal_code) AS rank_no, postal_code,
       previous_rank_no, previous_rank_no - rank_no AS places_gained,
       avg_rental_income, previous_rental_income, avg_listing_income, previous_listing_income
FROM r JOIN l USING (postal_code) LEFT JOIN earlier USING (postal_code) LEFT JOIN earlier_incomes USING (postal_code)

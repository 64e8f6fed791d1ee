WITH r AS (SELECT code AS postal_code, avg(income) AS avg_rental_income FROM line_documents GROUP BY ALL),
l AS (
    SELECT repaired AS postal_code, avg(income) AS avg_listing_income
    FROM repaired_listings WHERE is_delivered AND is_kept GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY avg_listing_income DESC NULLS LAST, postal_code) AS rank_no, *
FROM r JOIN l USING (postal_code)
